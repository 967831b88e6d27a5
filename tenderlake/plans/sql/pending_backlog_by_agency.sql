-- Saved notices still waiting for items or file lists, per agency.
with kept as (
    select * from notice_store where numero_controle_pncp is not null
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
)
select orgao_cnpj, count(*)::bigint as notices,
    count(*) filter (where not coalesce(lower(trim(detalhes_baixados)) = 'true', false))::bigint as pending_items,
    count(*) filter (where not coalesce(lower(trim(documentos_baixados)) = 'true', false))::bigint as pending_files
from kept group by orgao_cnpj
