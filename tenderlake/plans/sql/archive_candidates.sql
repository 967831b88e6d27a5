-- Saved file records that name an archive and were not inspected.
select line_no, numero_controle_pncp, url, titulo,
    case when lower(titulo) like '%.zip' then 'zip' when lower(titulo) like '%.rar' then 'rar'
         when lower(titulo) like '%.7zip' then '7zip' end as archive_kind
from file_store
where (lower(titulo) like '%.zip' or lower(titulo) like '%.rar' or lower(titulo) like '%.7zip')
  and not coalesce(lower(trim(verificacao_arquivos)) = 'true', false)
