-- Groups of saved rows equal in every column except line_no (nulls equal).
select 'notice_store' as table_name, min(line_no) as first_line_no, count(*)::bigint as copies
from notice_store
group by numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, orgao_nome, title, description, document_type,
    modalidade_licitacao_nome, situacao_nome, uf, municipio_nome, valor_global, data_publicacao_pncp,
    data_atualizacao_pncp, detalhes_baixados, documentos_baixados
having count(*) >= 2
union all
select 'item_store', min(line_no), count(*)::bigint
from item_store
group by numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, materialOuServico,
    valorUnitarioEstimado, valorTotal, quantidade, unidadeMedida, situacaoCompraItemNome, temResultado, catalogo,
    resultados_verificados
having count(*) >= 2
union all
select 'file_store', min(line_no), count(*)::bigint
from file_store
group by numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, sequencialDocumento, titulo, url,
    tipoDocumentoNome, dataPublicacaoPncp, verificacao_arquivos, resultados_verificados
having count(*) >= 2
