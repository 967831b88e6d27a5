-- Saved file records unioned with fetched ones, one row per notice key and url.
with responses as (
    select distinct request_id, run_id, request_seq, numero_controle_pncp, body from file_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
arrays as (
    select run_id, request_seq, numero_controle_pncp,
        from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end, '["JSON"]') as a
    from responses
),
recs as (
    select run_id, request_seq, numero_controle_pncp, unnest(a) as r, generate_subscripts(a, 1) - 1 as pos from arrays
),
rows as (
    select numero_controle_pncp, json_extract_string(r, '$.url') as url, json_extract_string(r, '$.titulo') as titulo,
        'fetched' as source, false as verificacao_arquivos, 1 as s, -run_id as a, -request_seq as b, pos as c
    from recs where json_type(r) = 'OBJECT'
    union all
    select numero_controle_pncp, url, titulo, 'saved', coalesce(lower(trim(verificacao_arquivos)) = 'true', false),
        0, line_no, 0, 0
    from file_store
)
select numero_controle_pncp, url, titulo, source, verificacao_arquivos from rows
qualify row_number() over (partition by numero_controle_pncp, url order by s, a, b, c) = 1
