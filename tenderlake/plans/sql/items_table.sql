-- Saved and fetched items, one row per item identity; the first saved row wins with its flag.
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
both_rows as (
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, materialOuServico,
        unidadeMedida, 'saved' as source, coalesce(lower(trim(resultados_verificados)) = 'true', false) as flag,
        0 as s, line_no as n
    from item_store
    union all
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, json_extract_string(r, '$.numeroItem'),
        json_extract_string(r, '$.descricao'), json_extract_string(r, '$.materialOuServico'),
        json_extract_string(r, '$.unidadeMedida'), 'fetched', false, 1, 0
    from payload
)
select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, materialOuServico,
    unidadeMedida, source, flag as resultados_verificados
from both_rows
qualify row_number() over (partition by numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem,
                                        descricao, materialOuServico, unidadeMedida order by s, n) = 1
