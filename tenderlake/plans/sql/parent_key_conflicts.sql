-- Item records whose own key fields disagree with the notice they were fetched for.
with responses as (
    select distinct request_id, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
elems as (
    select *, from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                        '["JSON"]') as recs
    from responses
),
recs as (
    select request_id, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
        unnest(recs) as r, generate_subscripts(recs, 1) - 1 as pos
    from elems
),
pairs as (
    select request_id, pos, 'numero_controle_pncp' as field, numero_controle_pncp as parent_value,
        json_extract_string(r, '$.numero_controle_pncp') as payload_value from recs where json_type(r) = 'OBJECT'
    union all
    select request_id, pos, 'orgao_cnpj', orgao_cnpj, json_extract_string(r, '$.orgao_cnpj')
    from recs where json_type(r) = 'OBJECT'
    union all
    select request_id, pos, 'ano', ano, json_extract_string(r, '$.ano') from recs where json_type(r) = 'OBJECT'
    union all
    select request_id, pos, 'numero_sequencial', numero_sequencial, json_extract_string(r, '$.numero_sequencial')
    from recs where json_type(r) = 'OBJECT'
)
select request_id, pos::int as pos, field, parent_value, payload_value from pairs
where payload_value is not null and parent_value is distinct from payload_value
