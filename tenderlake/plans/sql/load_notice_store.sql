-- Last saved row per notice key, flags read as booleans.
select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, title, situacao_nome, valor_global, line_no,
    coalesce(lower(trim(detalhes_baixados)) = 'true', false) as detalhes_baixados,
    coalesce(lower(trim(documentos_baixados)) = 'true', false) as documentos_baixados
from notice_store
qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
