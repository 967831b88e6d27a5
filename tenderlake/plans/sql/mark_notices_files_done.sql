-- File-list flag set for notices with a completed file response.
with kept as (
    select numero_controle_pncp, coalesce(lower(trim(documentos_baixados)) = 'true', false) as old
    from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
done as (
    select distinct numero_controle_pncp from file_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
)
select k.numero_controle_pncp, k.old or d.numero_controle_pncp is not null as documentos_baixados,
    not k.old and d.numero_controle_pncp is not null as changed
from kept k left join done d on k.numero_controle_pncp = d.numero_controle_pncp
