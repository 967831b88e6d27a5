-- Stored notices plus search keys not yet stored, flags false for new ones.
with stored as (
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, situacao_nome,
        coalesce(lower(trim(detalhes_baixados)) = 'true', false) as detalhes_baixados,
        coalesce(lower(trim(documentos_baixados)) = 'true', false) as documentos_baixados
    from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
pages as (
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
        json_extract_string(hit, '$.situacao_nome') as situacao_nome
    from raw where json_type(hit) = 'OBJECT'
),
fresh as (
    select * from hits
    qualify row_number() over (partition by numero_controle_pncp order by run_id, request_seq, pos) = 1
)
select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, situacao_nome, 'stored' as source,
    detalhes_baixados, documentos_baixados
from stored
union all
select f.numero_controle_pncp, f.orgao_cnpj, f.ano, f.numero_sequencial, f.situacao_nome, 'new', false, false
from fresh f
where not exists (select 1 from stored s where s.numero_controle_pncp is not distinct from f.numero_controle_pncp)
