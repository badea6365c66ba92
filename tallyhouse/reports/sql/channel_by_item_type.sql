WITH totals AS (
  SELECT
    item_type,
    round(sum(retail_sales), 2) AS retail,
    round(sum(warehouse_sales), 2) AS warehouse
  FROM {{cleaned_records}}
  GROUP BY item_type
)
SELECT
  item_type,
  retail::DOUBLE AS total_retail_sales,
  warehouse::DOUBLE AS total_warehouse_sales,
  round(
    ((retail * 100000000000)::HUGEINT // nullif(((retail + warehouse) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS retail_percentage
FROM totals
ORDER BY retail DESC, item_type NULLS LAST
