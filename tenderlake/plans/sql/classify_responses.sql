-- Fetch status of every recorded request, one row per (stage, request_id).
with logs as (
    select 'search' as stage, request_id, null::varchar as numero_controle_pncp, http_status, body from search_responses
    union all select 'items', request_id, numero_controle_pncp, http_status, body from item_responses
    union all select 'results', request_id, numero_controle_pncp, http_status, body from result_responses
    union all select 'files', request_id, numero_controle_pncp, http_status, body from file_responses
),
once as (select distinct stage, request_id, numero_controle_pncp, http_status, body from logs),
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
)
select stage, request_id, numero_controle_pncp,
    coalesce(pre, case when n is null then 'unexpected_shape' when n > 0 then 'ok' else 'empty' end) as status,
    (case when pre is null and n is not null then n end)::bigint as n_records,
    (pre is null and n is not null) as done
from sized
