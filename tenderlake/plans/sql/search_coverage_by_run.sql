-- Per run: requests, failures, hits, distinct and first-seen notices.
with once as (select distinct request_id, run_id, http_status, body from search_responses),
requests as (
    select run_id, count(*)::bigint as requests,
        count(*) filter (where http_status is null or http_status <> 200 or body is null)::bigint as failed
    from once group by run_id
),
pages as (
    select request_id, run_id, body from once
    where http_status = 200 and body is not null and json_valid(body)
      and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
),
raw as (select run_id, unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) as hit from pages),
hits as (
    select run_id,
        case when json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
             then json_extract_string(hit, '$.numero_controle_pncp') end as k
    from raw where json_type(hit) = 'OBJECT'
),
per_run as (select run_id, count(*)::bigint as hits, count(distinct k)::bigint as notices from hits group by run_id),
firsts as (
    select min(run_id) as run_id, k from hits where k is not null group by k
),
first_seen as (
    select run_id, count(*)::bigint as first_seen from firsts
    where k not in (select numero_controle_pncp from notice_store where numero_controle_pncp is not null)
    group by run_id
)
select r.run_id, requests, failed, coalesce(hits, 0)::bigint as hits, coalesce(notices, 0)::bigint as notices,
    coalesce(first_seen, 0)::bigint as first_seen
from requests r left join per_run p using (run_id) left join first_seen f using (run_id)
