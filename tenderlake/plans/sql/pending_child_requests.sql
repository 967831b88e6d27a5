-- Item and file-list requests for kept notices whose stage has not run.
with kept as (
    select *, coalesce(lower(trim(detalhes_baixados)) = 'true', false) as items_done,
        coalesce(lower(trim(documentos_baixados)) = 'true', false) as files_done
    from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
complete as (
    select * from kept
    where coalesce(numero_controle_pncp, '') <> '' and coalesce(orgao_cnpj, '') <> ''
      and coalesce(ano, '') <> '' and coalesce(numero_sequencial, '') <> ''
)
select 'items' as stage, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
    '/api/pncp/v1/orgaos/' || orgao_cnpj || '/compras/' || ano || '/' || numero_sequencial
        || '/itens?pagina=1&tamanhoPagina=20' as url
from complete where not items_done
union all
select 'files', numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
    '/api/pncp/v1/orgaos/' || orgao_cnpj || '/compras/' || ano || '/' || numero_sequencial
        || '/arquivos?pagina=1&tamanhoPagina=20'
from complete where not files_done
