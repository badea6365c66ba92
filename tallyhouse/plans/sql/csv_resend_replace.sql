WITH winners AS (
  SELECT file_name, file_id, count(*) OVER (PARTITION BY file_name) - 1 AS replaced_files
  FROM {{delivered_headers}}
  WHERE status = 'ok'
  QUALIFY 1 = row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC)
)
SELECT
  file_name, file_id, replaced_files,
  count(k.item_code) AS total_records,
  coalesce(sum(k.total_sales), 0)::DOUBLE AS total_sales
FROM winners
LEFT JOIN {{kept_lines}} AS k USING (file_id)
GROUP BY file_name, file_id, replaced_files
