WITH baselines AS (
  SELECT item_code, sum(total_sales) AS sold, count(*) AS records
  FROM {{cleaned_records}}
  GROUP BY item_code
  HAVING records >= 12 AND sold > 0
)
SELECT
  record_id, item_code, supplier,
  p.total_sales::DOUBLE AS total_sales,
  sold::DOUBLE / records AS baseline_sales,
  p.total_sales::DOUBLE / baseline_sales AS ratio
FROM {{cleaned_postings}} AS p
JOIN baselines USING (item_code)
WHERE p.total_sales * records > 2 * sold
