SELECT
  item_type,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  count(DISTINCT item_code) AS distinct_items,
  count(DISTINCT supplier) AS distinct_suppliers
FROM {{cleaned_records}}
GROUP BY item_type
ORDER BY total_sales DESC, item_type NULLS LAST
