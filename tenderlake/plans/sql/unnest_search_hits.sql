-- One row per object hit of every completed search page.
with pages as (
    select distinct request_id, run_id, request_seq, body from search_responses
    where http_status = 200 and body is not null and json_valid(body)
      and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
),
elems as (
    select request_id, run_id, request_seq, from_json(json_extract(body, '$.items'), '["JSON"]') as items from pages
),
hits as (
    select request_id, run_id, request_seq, unnest(items) as hit, generate_subscripts(items, 1) - 1 as pos from elems
)
select request_id, run_id, request_seq, pos::int as pos,
    case when json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
         then json_extract_string(hit, '$.numero_controle_pncp') end as numero_controle_pncp,
    case when json_type(hit, '$.orgao_cnpj') in ('VARCHAR', 'UBIGINT', 'BIGINT')
         then json_extract_string(hit, '$.orgao_cnpj') end as orgao_cnpj,
    case when json_type(hit, '$.ano') in ('VARCHAR', 'UBIGINT', 'BIGINT')
         then json_extract_string(hit, '$.ano') end as ano,
    case when json_type(hit, '$.numero_sequencial') in ('VARCHAR', 'UBIGINT', 'BIGINT')
         then json_extract_string(hit, '$.numero_sequencial') end as numero_sequencial,
    json_extract_string(hit, '$.title') as title,
    case when json_type(hit, '$.valor_global') in ('DOUBLE', 'UBIGINT', 'BIGINT')
         then json_extract(hit, '$.valor_global')::double end as valor_global,
    json_extract_string(hit, '$.situacao_nome') as situacao_nome,
    json_extract_string(hit, '$.document_type') as document_type
from hits where json_type(hit) = 'OBJECT'
