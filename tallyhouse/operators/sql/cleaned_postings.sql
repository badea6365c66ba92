-- Each clean posting of the feed once, with exact amounts.
SELECT
  *,
  retail_sales::DECIMAL(19, 6) + warehouse_sales AS total_sales,
  year || '-' || month AS year_month,
  retail_sales::DECIMAL(19, 6) - retail_transfers AS net_retail_sales
FROM (
  SELECT DISTINCT * REPLACE (
    coalesce(try_cast(retail_sales AS DECIMAL(18, 6)), 0) AS retail_sales,
    coalesce(try_cast(retail_transfers AS DECIMAL(18, 6)), 0) AS retail_transfers,
    coalesce(try_cast(warehouse_sales AS DECIMAL(18, 6)), 0) AS warehouse_sales
  )
  FROM sales_feed
  WHERE item_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
