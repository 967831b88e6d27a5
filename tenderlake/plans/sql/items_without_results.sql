-- Fetched items flagged as having a result for which no award result was found.
with item_pages as (
    select distinct request_id, numero_controle_pncp, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
item_recs as (
    select numero_controle_pncp,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from item_pages
),
flagged as (
    select distinct numero_controle_pncp, json_extract_string(r, '$.numeroItem') as numeroItem from item_recs
    where json_type(r) = 'OBJECT' and json_type(r, '$.temResultado') = 'BOOLEAN'
      and json_extract(r, '$.temResultado')::boolean
),
result_pages as (
    select distinct request_id, numero_controle_pncp, numero_item, body from result_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
answered as (
    select numero_controle_pncp, numero_item,
        bool_or(json_array_length(case when json_type(body) = 'ARRAY' then body
                                       else json_extract(body, '$.items') end) > 0) as has
    from result_pages group by numero_controle_pncp, numero_item
)
select f.numero_controle_pncp, f.numeroItem, a.has is not null as requested
from flagged f left join answered a
  on f.numero_controle_pncp = a.numero_controle_pncp and f.numeroItem = a.numero_item
where not coalesce(a.has, false)
