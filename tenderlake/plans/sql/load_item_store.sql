-- Every saved item row with the results flag as a boolean.
select line_no, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, valorTotal,
    coalesce(lower(trim(resultados_verificados)) = 'true', false) as resultados_verificados
from item_store
