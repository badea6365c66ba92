WITH totals AS (
  SELECT
    round(sum(retail_sales), 2) AS retail,
    round(sum(warehouse_sales), 2) AS warehouse,
    round(sum(retail_transfers), 2) AS transfers
  FROM {{cleaned_records}}
)
SELECT
  retail::DOUBLE AS total_retail_sales,
  warehouse::DOUBLE AS total_warehouse_sales,
  transfers::DOUBLE AS total_transfers,
  round(
    ((retail * 100000000000)::HUGEINT // nullif(((retail + warehouse) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS retail_percentage
FROM totals
