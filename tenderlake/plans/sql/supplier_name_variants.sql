-- Supplier ids recorded under two or more raw names.
with responses as (
    select distinct request_id, numero_controle_pncp, numero_item, body from result_responses
    where http_status = 200 and body is not null and json_valid(body)
      and (json_type(body) = 'ARRAY' or (json_type(body) = 'OBJECT' and json_type(body, '$.items') = 'ARRAY'))
),
recs as (
    select unnest(from_json(case when json_type(body) = 'ARRAY' then body else json_extract(body, '$.items') end,
                            '["JSON"]')) as r
    from responses
),
names as (
    select distinct json_extract_string(r, '$.niFornecedor') as niFornecedor,
        json_extract_string(r, '$.nomeRazaoSocialFornecedor') as name
    from recs where json_type(r) = 'OBJECT'
)
select niFornecedor, count(*)::bigint as variants,
    count(distinct trim(regexp_replace(lower(name),
        '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
        ' ', 'g')))::bigint as normalized_variants,
    list_sort(list(name)) as names
from names where niFornecedor is not null and name is not null
group by niFornecedor having count(*) >= 2
