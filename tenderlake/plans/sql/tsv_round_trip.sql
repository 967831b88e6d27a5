-- The loaded notice table as it reads back from tab-separated text: flags as
-- 'True'/'False' text, and empty text read back as null.
with kept as (
    select * from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
)
select nullif(numero_controle_pncp, '') as numero_controle_pncp, nullif(title, '') as title,
    nullif(valor_global, '') as valor_global,
    case when coalesce(lower(trim(detalhes_baixados)) = 'true', false) then 'True' else 'False' end
        as detalhes_baixados
from kept
