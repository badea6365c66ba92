WITH lines AS (SELECT file_id, count(*) AS lines FROM {{delivered_records}} GROUP BY file_id),
kept AS (
  SELECT file_id, count(*) AS kept, sum(filled) AS filled, sum(total_sales) AS sold
  FROM {{kept_lines}}
  GROUP BY file_id
)
SELECT
  file_id,
  status = 'ok' AS accepted,
  coalesce(lines, 0) AS rows_read,
  coalesce(kept, 0) AS rows_kept,
  rows_read - rows_kept AS rows_dropped,
  coalesce(filled, 0)::BIGINT AS measures_filled,
  coalesce(sold, 0)::DOUBLE AS total_sales
FROM {{delivered_headers}}
LEFT JOIN lines USING (file_id)
LEFT JOIN kept USING (file_id)
