SELECT
  item_code, item_description, item_type, supplier,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  round(
    ((sum(retail_sales) * 1000000000)::HUGEINT // nullif((count(*) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS avg_retail_sales
FROM {{cleaned_records}}
GROUP BY item_code, item_description, item_type, supplier
ORDER BY
  total_sales DESC,
  item_code, item_description NULLS LAST, item_type NULLS LAST, supplier NULLS LAST
LIMIT 20
