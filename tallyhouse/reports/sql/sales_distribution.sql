SELECT
  round(
    ((sum(retail_sales) * 1000000000)::HUGEINT // nullif((count(*) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS avg_retail_sales,
  round(max(retail_sales), 2)::DOUBLE AS max_retail_sales,
  round(min(retail_sales), 2)::DOUBLE AS min_retail_sales,
  round(
    ((sum(warehouse_sales) * 1000000000)::HUGEINT // nullif((count(*) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS avg_warehouse_sales,
  round(max(warehouse_sales), 2)::DOUBLE AS max_warehouse_sales,
  round(min(warehouse_sales), 2)::DOUBLE AS min_warehouse
FROM {{cleaned_records}}
