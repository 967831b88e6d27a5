-- Kept notices missing a key field needed for child requests.
with kept as (
    select * from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
checked as (
    select line_no, numero_controle_pncp,
        list_filter([
            case when numero_controle_pncp is null or numero_controle_pncp = '' then 'numero_controle_pncp' end,
            case when orgao_cnpj is null or orgao_cnpj = '' then 'orgao_cnpj' end,
            case when ano is null or ano = '' then 'ano' end,
            case when numero_sequencial is null or numero_sequencial = '' then 'numero_sequencial' end
        ], lambda x: x is not null) as missing
    from kept
)
select line_no, numero_controle_pncp, missing from checked where len(missing) > 0
