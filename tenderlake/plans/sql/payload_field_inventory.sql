-- Per stage and field: records carrying it, non-null ones and the JSON types seen.
with logs as (
    select 'search' as stage, request_id, http_status, body from search_responses
    union all select 'items', request_id, http_status, body from item_responses
    union all select 'results', request_id, http_status, body from result_responses
    union all select 'files', request_id, http_status, body from file_responses
),
valid as (
    select distinct stage, request_id,
        case when stage = 'search' then json_extract(body, '$.items')
             when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end as arr
    from logs
    where http_status = 200 and body is not null and json_valid(body)
      and ((stage = 'search' and json_type(body) = 'OBJECT' and coalesce(json_type(body, '$.items'), '') = 'ARRAY')
        or (stage <> 'search' and (json_type(body) = 'ARRAY'
            or (json_type(body) = 'OBJECT' and coalesce(json_type(body, '$.items'), '') = 'ARRAY'))))
),
elems as (select stage, request_id, from_json(arr, '["JSON"]') as recs from valid),
recs as (select stage, request_id, unnest(recs) as r, generate_subscripts(recs, 1) - 1 as pos from elems),
fields as (
    select stage, request_id, pos, e.key as field,
        case e.type when 'NULL' then null when 'OBJECT' then 'object' when 'ARRAY' then 'array'
             when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' else 'number' end as t
    from recs, json_each(recs.r) e
    where json_type(recs.r) = 'OBJECT'
)
select stage, field, count(*)::bigint as records, count(t)::bigint as non_null,
    list_sort(list(distinct t) filter (where t is not null)) as json_types
from fields group by stage, field
