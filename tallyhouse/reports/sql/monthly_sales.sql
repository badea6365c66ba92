SELECT
  month,
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  count(DISTINCT item_code) AS distinct_items_sold,
  count(*) AS total_records
FROM {{cleaned_records}}
GROUP BY month
ORDER BY month
