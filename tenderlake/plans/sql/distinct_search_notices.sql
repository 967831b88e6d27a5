-- One row per notice key: values of the earliest hit, hit and run counts.
with pages as (
    select distinct request_id, run_id, request_seq, body from search_responses
    where http_status = 200 and body is not null and json_valid(body)
      and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
),
elems as (
    select request_id, run_id, request_seq, from_json(json_extract(body, '$.items'), '["JSON"]') as items from pages
),
raw as (
    select request_id, run_id, request_seq, unnest(items) as hit, generate_subscripts(items, 1) - 1 as pos from elems
),
hits as (
    select run_id, request_seq, pos,
        case when json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
             then json_extract_string(hit, '$.numero_controle_pncp') end as numero_controle_pncp,
        case when json_type(hit, '$.orgao_cnpj') in ('VARCHAR', 'UBIGINT', 'BIGINT')
             then json_extract_string(hit, '$.orgao_cnpj') end as orgao_cnpj,
        case when json_type(hit, '$.ano') in ('VARCHAR', 'UBIGINT', 'BIGINT')
             then json_extract_string(hit, '$.ano') end as ano,
        case when json_type(hit, '$.numero_sequencial') in ('VARCHAR', 'UBIGINT', 'BIGINT')
             then json_extract_string(hit, '$.numero_sequencial') end as numero_sequencial,
        json_extract_string(hit, '$.situacao_nome') as situacao_nome,
        case when json_type(hit, '$.valor_global') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(hit, '$.valor_global')::double end as valor_global
    from raw where json_type(hit) = 'OBJECT'
),
ranked as (
    select *, row_number() over (partition by numero_controle_pncp order by run_id, request_seq, pos) as rn,
        count(*) over (partition by numero_controle_pncp) as hits
    from hits
),
runs as (select numero_controle_pncp, count(distinct run_id) as runs from hits group by numero_controle_pncp)
select r.numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, situacao_nome, valor_global, hits::bigint as hits,
    runs::bigint as runs
from ranked r join runs u on r.numero_controle_pncp is not distinct from u.numero_controle_pncp
where rn = 1
