-- Requests that cannot be used, with the reason and the start of the body.
with logs as (
    select 'search' as stage, request_id, run_id, http_status, body from search_responses
    union all select 'items', request_id, run_id, http_status, body from item_responses
    union all select 'results', request_id, run_id, http_status, body from result_responses
    union all select 'files', request_id, run_id, http_status, body from file_responses
),
once as (select distinct * from logs),
classified as (
    select *,
        case when http_status is null or http_status <> 200 or body is null then 'failed'
             when not json_valid(body) then 'malformed'
             when stage = 'search' and not (json_type(body) = 'OBJECT' and coalesce(json_type(body, '$.items'), '') = 'ARRAY')
                  then 'unexpected_shape'
             when stage <> 'search' and not (json_type(body) = 'ARRAY'
                  or (json_type(body) = 'OBJECT' and coalesce(json_type(body, '$.items'), '') = 'ARRAY')) then 'unexpected_shape'
        end as reason
    from once
)
select stage, request_id, run_id, http_status, reason, left(body, 200) as body_prefix
from classified where reason is not null
