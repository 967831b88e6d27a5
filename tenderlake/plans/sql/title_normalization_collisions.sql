-- Normal forms of saved notice titles held by two or more distinct raw titles.
with kept as (
    select numero_controle_pncp, title from notice_store
    qualify row_number() over (partition by numero_controle_pncp order by line_no desc) = 1
),
normal as (
    select title, trim(regexp_replace(lower(nfc_normalize(title)),
        '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
        ' ', 'g')) as title_norm
    from kept where numero_controle_pncp is not null and title is not null
)
select title_norm, count(distinct title)::bigint as raw_titles, count(*)::bigint as notices
from normal group by title_norm having count(distinct title) >= 2
