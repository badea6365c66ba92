SELECT
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  round(sum(retail_transfers), 2)::DOUBLE AS total_retail_transfers,
  count(DISTINCT item_code) AS distinct_items_sold,
  count(DISTINCT supplier) AS distinct_suppliers,
  count(DISTINCT item_type) AS distinct_item_types,
  count(*) AS total_records
FROM {{cleaned_records}}
