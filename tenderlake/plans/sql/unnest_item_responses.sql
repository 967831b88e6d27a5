-- Distinct item records stamped with their notice keys; equal payloads are one row.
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
)
select distinct numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, identity,
    json_extract_string(r, '$.numeroItem') as numeroItem, json_extract_string(r, '$.descricao') as descricao,
    json_extract_string(r, '$.materialOuServico') as materialOuServico,
    case when json_type(r, '$.valorTotal') = 'DOUBLE'
         then regexp_replace(json_extract_string(r, '$.valorTotal'), '\.0+$', '')
         else json_extract_string(r, '$.valorTotal') end as valorTotal,
    case when json_type(r, '$.quantidade') = 'DOUBLE'
         then regexp_replace(json_extract_string(r, '$.quantidade'), '\.0+$', '')
         else json_extract_string(r, '$.quantidade') end as quantidade,
    json_extract_string(r, '$.unidadeMedida') as unidadeMedida,
    case when json_type(r, '$.catalogo') = 'OBJECT'
         then (select '{' || string_agg(to_json(x.key) || ':' || x.value, ',' order by x.key) || '}'
               from json_each(json_extract(r, '$.catalogo')) x)
         else json_extract_string(r, '$.catalogo') end as catalogo,
    false as resultados_verificados
from payload
