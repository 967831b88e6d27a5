-- Per notice: fetched items, awarded items, estimated and awarded totals.
with item_pages as (
    select distinct request_id, run_id, request_seq, numero_controle_pncp, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
item_elems as (
    select *, from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                        '["JSON"]') as recs
    from item_pages
),
item_recs as (
    select run_id, request_seq, numero_controle_pncp, unnest(recs) as r, generate_subscripts(recs, 1) - 1 as pos
    from item_elems
),
items as (
    select numero_controle_pncp, json_extract_string(r, '$.numeroItem') as numeroItem,
        case when json_type(r, '$.valorTotal') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(r, '$.valorTotal')::double end as valorTotal
    from item_recs where json_type(r) = 'OBJECT'
    qualify row_number() over (partition by numero_controle_pncp, json_extract_string(r, '$.numeroItem')
                               order by run_id, request_seq, pos) = 1
),
result_pages as (
    select distinct request_id, numero_controle_pncp, numero_item, body from result_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
result_recs as (
    select numero_controle_pncp, numero_item,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from result_pages
),
results as (
    select distinct numero_controle_pncp, numero_item,
        json_extract_string(r, '$.sequencialResultado') as sequencialResultado,
        json_extract_string(r, '$.niFornecedor') as niFornecedor,
        json_extract_string(r, '$.tipoPessoa') as tipoPessoa,
        json_extract_string(r, '$.nomeRazaoSocialFornecedor') as nomeRazaoSocialFornecedor,
        case when json_type(r, '$.valorTotalHomologado') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(r, '$.valorTotalHomologado')::double end as valorTotalHomologado,
        json_extract_string(r, '$.situacaoCompraItemResultadoNome') as situacao
    from result_recs where json_type(r) = 'OBJECT'
),
awards as (
    select numero_controle_pncp, numero_item, sum(valorTotalHomologado) as awarded from results
    where situacao is distinct from 'Cancelado' group by numero_controle_pncp, numero_item
)
select i.numero_controle_pncp, count(*)::bigint as items, count(a.numero_controle_pncp)::bigint as awarded_items,
    sum(i.valorTotal) as estimated_total, sum(a.awarded) as awarded_total
from items i left join awards a on i.numero_controle_pncp = a.numero_controle_pncp and i.numeroItem = a.numero_item
group by i.numero_controle_pncp
