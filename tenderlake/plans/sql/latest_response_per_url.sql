-- Per (stage, url): latest request, its status, request count, ever completed.
with logs as (
    select 'search' as stage, request_id, run_id, request_seq, url, http_status, body from search_responses
    union all select 'items', request_id, run_id, request_seq, url, http_status, body from item_responses
    union all select 'results', request_id, run_id, request_seq, url, http_status, body from result_responses
    union all select 'files', request_id, run_id, request_seq, url, http_status, body from file_responses
),
once as (select distinct * from logs),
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
    select stage, url, request_id, run_id, request_seq,
        coalesce(pre, case when n is null then 'unexpected_shape' when n > 0 then 'ok' else 'empty' end) as status
    from sized
)
select stage, url, arg_max(request_id, (run_id, request_seq, request_id)) as request_id,
    arg_max(status, (run_id, request_seq, request_id)) as status, count(*)::bigint as responses,
    bool_or(status in ('ok', 'empty')) as ever_done
from classified group by stage, url
