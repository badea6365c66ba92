WITH suppliers AS (
  SELECT
    year, month, supplier,
    round(sum(total_sales), 2) AS sold,
    sum(sum(total_sales)) OVER (PARTITION BY year, month) AS market
  FROM {{cleaned_postings}}
  GROUP BY year, month, supplier
)
SELECT
  year, month, supplier,
  sold::DOUBLE AS supplier_sales,
  round(
    ((sold * 100000000000)::HUGEINT // nullif((market * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS market_share_percent,
  (rank() OVER (PARTITION BY year, month ORDER BY sold DESC))::INTEGER AS supplier_rank
FROM suppliers
QUALIFY supplier_rank <= 5
