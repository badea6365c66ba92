-- Each valid correction once, cleaned.
SELECT
  *,
  retail_sales::DECIMAL(19, 6) + warehouse_sales AS total_sales,
  lower(trim(change_type, ' ')) = 'delete' AS is_deleted
FROM (
  SELECT DISTINCT * REPLACE (
    coalesce(try_cast(retail_sales AS DECIMAL(18, 6)), 0) AS retail_sales,
    coalesce(try_cast(retail_transfers AS DECIMAL(18, 6)), 0) AS retail_transfers,
    coalesce(try_cast(warehouse_sales AS DECIMAL(18, 6)), 0) AS warehouse_sales
  )
  FROM sales_corrections
  WHERE item_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND lower(trim(change_type, ' ')) IN ('upsert', 'delete')
)
