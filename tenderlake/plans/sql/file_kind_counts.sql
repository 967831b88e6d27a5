-- Fetched file records, one per notice key and url, counted by title extension.
with pages as (
    select distinct request_id, run_id, request_seq, numero_controle_pncp, body from file_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
elems as (
    select *, from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                        '["JSON"]') as recs
    from pages
),
recs as (
    select run_id, request_seq, numero_controle_pncp, unnest(recs) as r, generate_subscripts(recs, 1) - 1 as pos
    from elems
),
files as (
    select numero_controle_pncp, json_extract_string(r, '$.url') as url, json_extract_string(r, '$.titulo') as titulo
    from recs where json_type(r) = 'OBJECT'
    qualify row_number() over (partition by numero_controle_pncp, json_extract_string(r, '$.url')
                               order by run_id desc, request_seq desc, pos) = 1
)
select lower(regexp_extract(titulo, '\.([\p{L}\p{N}]{1,5})$', 1)) as extension, count(*)::bigint as files,
    count(distinct numero_controle_pncp)::bigint as notices,
    count(*) filter (where lower(titulo) like '%.zip' or lower(titulo) like '%.rar'
                     or lower(titulo) like '%.7zip')::bigint as archives
from files group by 1
