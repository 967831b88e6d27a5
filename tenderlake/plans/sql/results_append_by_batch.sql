-- Award results per run, each distinct result once per run.
with responses as (
    select distinct request_id, run_id, numero_controle_pncp, numero_item, body from result_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
recs as (
    select run_id, numero_controle_pncp, numero_item,
        unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                         '["JSON"]')) as r
    from responses
),
rows as (
    select distinct run_id, numero_controle_pncp, numero_item,
        json_extract_string(r, '$.sequencialResultado') as sequencialResultado,
        json_extract_string(r, '$.niFornecedor') as niFornecedor,
        json_extract_string(r, '$.tipoPessoa') as tipoPessoa,
        json_extract_string(r, '$.nomeRazaoSocialFornecedor') as nomeRazaoSocialFornecedor,
        case when json_type(r, '$.valorTotalHomologado') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(r, '$.valorTotalHomologado')::double end as valorTotalHomologado,
        json_extract_string(r, '$.situacaoCompraItemResultadoNome') as situacao
    from recs where json_type(r) = 'OBJECT'
)
select run_id, numero_controle_pncp, numero_item, sequencialResultado, niFornecedor, valorTotalHomologado from rows
