WITH items AS (
  SELECT
    item_code, sold,
    row_number() OVER best_first AS sales_position,
    sum(sold) OVER best_first AS running,
    sum(sold) OVER () AS overall
  FROM (SELECT item_code, sum(total_sales) AS sold FROM {{cleaned_records}} GROUP BY ALL)
  WHERE sold > 0
  WINDOW best_first AS (ORDER BY sold DESC, item_code)
)
SELECT
  item_code,
  round(sold, 2)::DOUBLE AS total_sales,
  sales_position,
  round(
    ((running * 100000000000)::HUGEINT // nullif((overall * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS cumulative_percent,
  CASE
    WHEN (running - sold) * 100 < overall * 80 THEN 'A'
    WHEN (running - sold) * 100 < overall * 95 THEN 'B'
    ELSE 'C'
  END AS pareto_class
FROM items
