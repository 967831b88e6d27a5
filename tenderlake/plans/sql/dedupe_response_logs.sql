-- One row per recorded request with the number of copies.
with logs as (
    select 'search' as stage, request_id, run_id, request_seq, fetched_at, http_status, attempts from search_responses
    union all select 'items', request_id, run_id, request_seq, fetched_at, http_status, attempts from item_responses
    union all select 'results', request_id, run_id, request_seq, fetched_at, http_status, attempts from result_responses
    union all select 'files', request_id, run_id, request_seq, fetched_at, http_status, attempts from file_responses
)
select stage, request_id, any_value(run_id) as run_id, any_value(request_seq) as request_seq,
    count(*)::bigint as copies, any_value(fetched_at) as fetched_at, any_value(http_status) as http_status,
    any_value(attempts) as attempts
from logs group by stage, request_id
