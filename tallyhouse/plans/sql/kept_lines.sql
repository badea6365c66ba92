-- The delivered records that cleaning keeps, with their total and the measures it fills in.
SELECT
  file_id, year, month, item_code,
  coalesce(retail_sales, 0)::DECIMAL(19, 6) + coalesce(warehouse_sales, 0) AS total_sales,
  3 - list_count([retail_sales, retail_transfers, warehouse_sales]) AS filled
FROM {{delivered_records}}
WHERE item_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
