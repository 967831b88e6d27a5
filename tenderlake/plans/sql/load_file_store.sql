-- Every saved file row with the inspected flag as a boolean.
select line_no, numero_controle_pncp, url, titulo,
    coalesce(lower(trim(verificacao_arquivos)) = 'true', false) as verificacao_arquivos
from file_store
