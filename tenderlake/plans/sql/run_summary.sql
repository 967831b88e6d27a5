-- Row counts of the four harvested tables, each counted from its own query.
select 'notices' as table_name, count(*)::bigint as row_count from (
    with stored as (
        select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, situacao_nome,
            coalesce(lower(trim(detalhes_baixados)) = 'true', false) as detalhes_baixados,
            coalesce(lower(trim(documentos_baixados)) = 'true', false) as documentos_baixados
        from notice_store
        qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
    ),
    pages as (
        select distinct request_id, run_id, request_seq, body from search_responses
        where http_status = 200 and body is not null and json_valid(body)
          and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
    ),
    elems as (
        select request_id, run_id, request_seq, from_json(json_extract(body, '$.items'), '["JSON"]') as items from pages
    ),
    raw as (
        select request_id, run_id, request_seq, unnest(items) as hit, generate_subscripts(items, 1) - 1 as pos from elems
    ),
    hits as (
        select run_id, request_seq, pos,
            case when json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
                 then json_extract_string(hit, '$.numero_controle_pncp') end as numero_controle_pncp,
            case when json_type(hit, '$.orgao_cnpj') in ('VARCHAR', 'UBIGINT', 'BIGINT')
                 then json_extract_string(hit, '$.orgao_cnpj') end as orgao_cnpj,
            case when json_type(hit, '$.ano') in ('VARCHAR', 'UBIGINT', 'BIGINT')
                 then json_extract_string(hit, '$.ano') end as ano,
            case when json_type(hit, '$.numero_sequencial') in ('VARCHAR', 'UBIGINT', 'BIGINT')
                 then json_extract_string(hit, '$.numero_sequencial') end as numero_sequencial,
            json_extract_string(hit, '$.situacao_nome') as situacao_nome
        from raw where json_type(hit) = 'OBJECT'
    ),
    fresh as (
        select * from hits
        qualify row_number() over (partition by numero_controle_pncp order by run_id, request_seq, pos) = 1
    )
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, situacao_nome, 'stored' as source,
        detalhes_baixados, documentos_baixados
    from stored
    union all
    select f.numero_controle_pncp, f.orgao_cnpj, f.ano, f.numero_sequencial, f.situacao_nome, 'new', false, false
    from fresh f
    where not exists (select 1 from stored s where s.numero_controle_pncp is not distinct from f.numero_controle_pncp)
)
union all
select 'items' as table_name, count(*)::bigint as row_count from (
    with responses as (
        select distinct request_id, numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, body from item_responses
        where http_status = 200 and body is not null and json_valid(body)
          and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
    ),
    recs as (
        select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial,
            unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                             '["JSON"]')) as r
        from responses
    ),
    payload as (
        select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, r,
            (select list_sort(list(e.key || '=' || case e.type
                        when 'DOUBLE' then regexp_replace(e.value, '\.0+$', '')
                        when 'OBJECT' then (select '{' || string_agg(to_json(x.key) || ':' || x.value, ',' order by x.key)
                                                   || '}' from json_each(e.value) x)
                        else e.value end))
             from json_each(r) e
             where e.key not in ('numero_controle_pncp', 'orgao_cnpj', 'ano', 'numero_sequencial')) as identity
        from recs where json_type(r) = 'OBJECT'
    ),
    both_rows as (
        select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, materialOuServico,
            unidadeMedida, 'saved' as source, coalesce(lower(trim(resultados_verificados)) = 'true', false) as flag,
            0 as s, line_no as n
        from item_store
        union all
        select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, json_extract_string(r, '$.numeroItem'),
            json_extract_string(r, '$.descricao'), json_extract_string(r, '$.materialOuServico'),
            json_extract_string(r, '$.unidadeMedida'), 'fetched', false, 1, 0
        from payload
    )
    select numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem, descricao, materialOuServico,
        unidadeMedida, source, flag as resultados_verificados
    from both_rows
    qualify row_number() over (partition by numero_controle_pncp, orgao_cnpj, ano, numero_sequencial, numeroItem,
                                            descricao, materialOuServico, unidadeMedida order by s, n) = 1
)
union all
select 'results' as table_name, count(*)::bigint as row_count from (
    with responses as (
        select distinct request_id, numero_controle_pncp, numero_item, body from result_responses
        where http_status = 200 and body is not null and json_valid(body)
          and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
    ),
    recs as (
        select numero_controle_pncp, numero_item,
            unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                             '["JSON"]')) as r
        from responses
    )
    select distinct numero_controle_pncp, numero_item,
        json_extract_string(r, '$.sequencialResultado') as sequencialResultado,
        json_extract_string(r, '$.niFornecedor') as niFornecedor,
        json_extract_string(r, '$.tipoPessoa') as tipoPessoa,
        json_extract_string(r, '$.nomeRazaoSocialFornecedor') as nomeRazaoSocialFornecedor,
        case when json_type(r, '$.valorTotalHomologado') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(r, '$.valorTotalHomologado')::double end as valorTotalHomologado,
        json_extract_string(r, '$.situacaoCompraItemResultadoNome') as situacao
    from recs where json_type(r) = 'OBJECT'
)
union all
select 'files' as table_name, count(*)::bigint as row_count from (
    with responses as (
        select distinct request_id, run_id, request_seq, numero_controle_pncp, body from file_responses
        where http_status = 200 and body is not null and json_valid(body)
          and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
    ),
    arrays as (
        select run_id, request_seq, numero_controle_pncp,
            from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end, '["JSON"]') as a
        from responses
    ),
    recs as (
        select run_id, request_seq, numero_controle_pncp, unnest(a) as r, generate_subscripts(a, 1) - 1 as pos from arrays
    ),
    rows as (
        select numero_controle_pncp, json_extract_string(r, '$.url') as url, json_extract_string(r, '$.titulo') as titulo,
            'fetched' as source, false as verificacao_arquivos, 1 as s, -run_id as a, -request_seq as b, pos as c
        from recs where json_type(r) = 'OBJECT'
        union all
        select numero_controle_pncp, url, titulo, 'saved', coalesce(lower(trim(verificacao_arquivos)) = 'true', false),
            0, line_no, 0, 0
        from file_store
    )
    select numero_controle_pncp, url, titulo, source, verificacao_arquivos from rows
    qualify row_number() over (partition by numero_controle_pncp, url order by s, a, b, c) = 1
)
