-- New notices of the search sweep with their distinct item rows and whether items were answered.
with responses as (
    select distinct request_id, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
recs as (
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from responses
),
payload as (
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, r,
        (select list_sort(list(e.key || '=' || case e.type
                    when 'DOUBLE' then regexp_replace(e.value, '\.0+$', '')
                    when 'OBJECT' then (select '{' || string_agg(to_json(x.key) || ':' || x.value, ',' order by x.key)
                                               || '}' from json_each(e.value) x)
                    else e.value end))
         from json_each(r) e
         where e.key not in ('numero_controle_pncp', 'orgao_cnpj', 'ano', 'numero_sequencial')) as identity
    from recs where json_type(r) = 'OBJECT'
),
items as (
    select numero_controle_pncp, count(*)::bigint as items
    from (select distinct numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, identity from payload)
    group by numero_controle_pncp
),
pages as (
    select distinct request_id, body from search_responses
    where http_status = 200 and body is not null and json_valid(body)
      and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
),
hits as (select unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) as hit from pages),
hit_keys as (
    select distinct json_extract_string(hit, '$.numero_controle_pncp') as numero_controle_pncp from hits
    where json_type(hit) = 'OBJECT' and json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
),
new as (
    select numero_controle_pncp from hit_keys
    where numero_controle_pncp not in (select numero_controle_pncp from notice_store
                                       where numero_controle_pncp is not null)
)
select n.numero_controle_pncp, coalesce(i.items, 0)::bigint as items,
    n.numero_controle_pncp in (select numero_controle_pncp from responses) as has_response
from new n left join items i using (numero_controle_pncp)
