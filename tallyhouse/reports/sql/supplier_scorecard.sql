WITH years AS (
  SELECT
    year, supplier,
    sum(total_sales) AS sold,
    sum(retail_sales) AS retail,
    count(DISTINCT item_code) AS items,
    sum(sum(total_sales)) OVER (PARTITION BY year) AS market
  FROM {{cleaned_records}}
  GROUP BY year, supplier
)
SELECT
  y.year, y.supplier,
  round(y.sold, 2)::DOUBLE AS total_sales,
  (rank() OVER (PARTITION BY y.year ORDER BY round(y.sold, 2) DESC))::INTEGER AS supplier_rank,
  y.items AS distinct_items,
  round(
    ((y.sold * 100000000000)::HUGEINT // nullif((y.market * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS market_share_percent,
  round(
    ((y.retail * 100000000000)::HUGEINT // nullif((y.sold * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS retail_percentage,
  round(b.sold, 2)::DOUBLE AS prev_year_sales,
  round(
    (((y.sold - b.sold) * 100000000000)::HUGEINT // nullif((b.sold * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS yoy_growth
FROM years AS y
LEFT JOIN years AS b ON b.supplier IS NOT DISTINCT FROM y.supplier AND b.year = y.year::BIGINT - 1
