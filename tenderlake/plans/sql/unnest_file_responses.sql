-- Distinct attached-file records stamped with the notice keys.
with responses as (
    select distinct request_id, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, body from file_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
recs as (
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from responses
)
select distinct numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
    json_extract_string(r, '$.sequencialDocumento') as sequencialDocumento,
    json_extract_string(r, '$.titulo') as titulo,
    json_extract_string(r, '$.url') as url,
    json_extract_string(r, '$.tipoDocumentoNome') as tipoDocumentoNome,
    case when json_type(r, '$.statusAtivo') = 'BOOLEAN' then json_extract(r, '$.statusAtivo')::boolean end as statusAtivo,
    false as verificacao_arquivos
from recs where json_type(r) = 'OBJECT'
