-- The ten agencies with most distinct fetched items, ties by tax id.
with responses as (
    select distinct request_id, orgao_cnpj, numero_controle_pncp, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
recs as (
    select orgao_cnpj, numero_controle_pncp,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from responses
),
items as (
    select distinct orgao_cnpj, numero_controle_pncp, json_extract_string(r, '$.numeroItem') as numeroItem
    from recs where json_type(r) = 'OBJECT'
),
per_agency as (
    select orgao_cnpj, count(*)::bigint as items, count(distinct numero_controle_pncp)::bigint as notices
    from items group by orgao_cnpj
)
select (row_number() over (order by items desc, orgao_cnpj))::int as rank, orgao_cnpj, items, notices
from per_agency order by items desc, orgao_cnpj limit 10
