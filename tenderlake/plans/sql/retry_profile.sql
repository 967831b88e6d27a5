-- Requests and remaining failures per stage and number of attempts.
with logs as (
    select distinct 'search' as stage, request_id, attempts, http_status, body is null as no_body from search_responses
    union all select distinct 'items', request_id, attempts, http_status, body is null from item_responses
    union all select distinct 'results', request_id, attempts, http_status, body is null from result_responses
    union all select distinct 'files', request_id, attempts, http_status, body is null from file_responses
)
select stage, attempts, count(*)::bigint as requests,
    count(*) filter (where http_status is null or http_status <> 200 or no_body)::bigint as failed
from logs group by stage, attempts
