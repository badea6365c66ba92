SELECT
  supplier,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  count(DISTINCT item_code) AS distinct_items_sold,
  count(*) AS total_records
FROM {{cleaned_records}}
GROUP BY supplier
ORDER BY total_sales DESC, supplier NULLS LAST
LIMIT 20
