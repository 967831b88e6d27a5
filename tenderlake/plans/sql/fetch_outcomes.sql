-- Requests, attempts and records per (stage, status).
with logs as (
    select 'search' as stage, request_id, http_status, attempts, body from search_responses
    union all select 'items', request_id, http_status, attempts, body from item_responses
    union all select 'results', request_id, http_status, attempts, body from result_responses
    union all select 'files', request_id, http_status, attempts, body from file_responses
),
once as (select distinct stage, request_id, http_status, attempts, body from logs),
sized as (
    select *,
        case when http_status is null or http_status <> 200 or body is null then 'failed'
             when not json_valid(body) then 'malformed' end as pre,
        case when body is not null and json_valid(body) then
            case when stage = 'search' then
                     case when json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
                          then json_array_length(body, '$.items') end
                 when json_type(body) = 'ARRAY' then json_array_length(body)
                 when json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
                      then json_array_length(body, '$.items') end
        end as n
    from once
),
classified as (
    select stage, attempts, n,
        coalesce(pre, case when n is null then 'unexpected_shape' when n > 0 then 'ok' else 'empty' end) as status
    from sized
)
select stage, status, count(*)::bigint as requests, coalesce(sum(attempts), 0)::bigint as attempts,
    coalesce(sum(case when status = 'ok' then n end), 0)::bigint as records
from classified group by stage, status
