-- Distinct items per notice and whether a first page came back full.
with responses as (
    select distinct request_id, numero_controle_pncp, tamanho_pagina, body from item_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
arrays as (
    select numero_controle_pncp, tamanho_pagina,
        case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end as arr
    from responses
),
pages as (
    select numero_controle_pncp, max(json_array_length(arr))::bigint as records,
        bool_or(json_array_length(arr) >= tamanho_pagina) as page_full
    from arrays group by numero_controle_pncp
),
recs as (select numero_controle_pncp, unnest(from_json(arr, '["JSON"]')) as r from arrays),
items as (
    select numero_controle_pncp, count(distinct json_extract_string(r, '$.numeroItem'))::bigint as items
    from recs where json_type(r) = 'OBJECT' group by numero_controle_pncp
)
select p.numero_controle_pncp, coalesce(i.items, 0)::bigint as items, p.records, p.page_full
from pages p left join items i using (numero_controle_pncp)
