WITH suppliers AS (
  SELECT supplier, round(sum(total_sales), 2) AS sold, sum(sum(total_sales)) OVER () AS market
  FROM {{cleaned_records}}
  GROUP BY supplier
)
SELECT
  supplier,
  sold::DOUBLE AS supplier_sales,
  round(
    ((sold * 100000000000)::HUGEINT // nullif((market * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS market_share_percent
FROM suppliers
ORDER BY market_share_percent DESC NULLS LAST, sold DESC, supplier NULLS LAST
LIMIT 20
