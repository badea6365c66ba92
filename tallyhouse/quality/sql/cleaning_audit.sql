WITH records AS (
  SELECT
    concat_ws(
      ', ',
      CASE WHEN item_code IS NULL THEN 'item_code' END,
      CASE WHEN year IS NULL THEN 'year' END,
      CASE WHEN month IS NULL THEN 'month' END
    ) AS lacking,
    try_cast(retail_sales AS DECIMAL(18, 6)) AS retail,
    try_cast(retail_transfers AS DECIMAL(18, 6)) AS transfers,
    try_cast(warehouse_sales AS DECIMAL(18, 6)) AS warehouse
  FROM sales_records
)
SELECT
  CASE WHEN lacking = '' THEN 'kept' ELSE 'missing ' || lacking END AS outcome,
  count(*) AS total_records,
  3 * count(*) - count(retail) - count(transfers) - count(warehouse) AS unusable_measures,
  (coalesce(sum(retail), 0) + coalesce(sum(warehouse), 0))::DOUBLE AS total_sales
FROM records
GROUP BY lacking
