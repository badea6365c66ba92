SELECT
  year, month,
  count(DISTINCT file_id) AS files,
  count(*) AS total_records,
  count(DISTINCT item_code) AS distinct_items_sold,
  round(sum(total_sales), 2)::DOUBLE AS total_sales
FROM {{kept_lines}}
GROUP BY year, month
