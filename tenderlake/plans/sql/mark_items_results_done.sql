-- Results-fetched flag set for saved items with a completed result response.
with items as (
    select numero_controle_pncp, numeroItem, bool_or(coalesce(lower(trim(resultados_verificados)) = 'true', false)) as old
    from item_store group by numero_controle_pncp, numeroItem
),
done as (
    select distinct numero_controle_pncp, numero_item from result_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
)
select i.numero_controle_pncp, i.numeroItem, i.old or d.numero_item is not null as resultados_verificados
from items i left join done d on i.numero_controle_pncp = d.numero_controle_pncp and i.numeroItem = d.numero_item
