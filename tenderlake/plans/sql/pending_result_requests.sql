-- Award-result requests for saved items whose results were not fetched.
with pending as (
    select * from item_store
    where not coalesce(lower(trim(resultados_verificados)) = 'true', false)
      and coalesce(numero_controle_pncp, '') <> '' and coalesce(orgao_cnpj, '') <> ''
      and coalesce(ano, '') <> '' and coalesce(numero_sequencial, '') <> '' and coalesce(numeroItem, '') <> ''
),
firsts as (
    select * from pending
    qualify row_number() over (partition by numero_controle_pncp, numeroItem order by line_no) = 1
)
select numero_controle_pncp, numeroItem,
    '/api/pncp/v1/orgaos/' || orgao_cnpj || '/compras/' || ano || '/' || numero_sequencial || '/itens/'
        || numeroItem || '/resultados?pagina=1&tamanhoPagina=20' as url
from firsts
