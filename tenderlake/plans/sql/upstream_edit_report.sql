-- Stored notices whose newest search copy has another status or value.
with stored as (
    select numero_controle_pncp, situacao_nome as stored_situacao, try_cast(valor_global as double) as stored_valor
    from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
pages as (
    select distinct request_id, run_id, request_seq, body from search_responses
    where http_status = 200 and body is not null and json_valid(body)
      and json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'
),
elems as (select run_id, request_seq, from_json(json_extract(body, '$.items'), '["JSON"]') as items from pages),
hits as (
    select run_id, request_seq, unnest(items) as hit, generate_subscripts(items, 1) - 1 as pos from elems
),
fresh as (
    select json_extract_string(hit, '$.numero_controle_pncp') as numero_controle_pncp,
        json_extract_string(hit, '$.situacao_nome') as fresh_situacao,
        case when json_type(hit, '$.valor_global') in ('DOUBLE', 'UBIGINT', 'BIGINT')
             then json_extract(hit, '$.valor_global')::double end as fresh_valor
    from hits
    where json_type(hit) = 'OBJECT' and json_type(hit, '$.numero_controle_pncp') in ('VARCHAR', 'UBIGINT', 'BIGINT')
    qualify row_number() over (partition by json_extract_string(hit, '$.numero_controle_pncp')
                               order by run_id desc, request_seq desc, pos desc) = 1
)
select s.numero_controle_pncp, stored_situacao, fresh_situacao, stored_valor, fresh_valor
from stored s join fresh f using (numero_controle_pncp)
where s.numero_controle_pncp is not null
  and (stored_situacao is distinct from fresh_situacao
       or round(stored_valor::decimal(38, 6), 2) is distinct from round(fresh_valor::decimal(38, 6), 2))
