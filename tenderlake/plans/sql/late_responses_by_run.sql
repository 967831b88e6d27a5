-- Requests per stage and run recorded after the run's month ended.
with logs as (
    select distinct 'search' as stage, request_id, run_id, fetched_at from search_responses
    union all select distinct 'items', request_id, run_id, fetched_at from item_responses
    union all select distinct 'results', request_id, run_id, fetched_at from result_responses
    union all select distinct 'files', request_id, run_id, fetched_at from file_responses
),
bounded as (
    select *, make_timestamptz((run_id // 100)::int, (run_id % 100)::int, 1, 0, 0, 0, 'UTC')
              + interval 1 month as month_end
    from logs
)
select stage, run_id, count(*)::bigint as requests, count(*) filter (where fetched_at >= month_end)::bigint as late,
    max(case when fetched_at >= month_end
             then (epoch(fetched_at) - epoch(month_end)) / 86400.0 end) as max_days_late
from bounded group by stage, run_id
