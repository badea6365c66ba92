WITH filled (column_name, data_type, total_records, filled) AS (
  SELECT 'YEAR', 'int', count(*), count(year) FROM sales_records
  UNION ALL SELECT 'MONTH', 'int', count(*), count(month) FROM sales_records
  UNION ALL SELECT 'SUPPLIER', 'string', count(*), count(supplier) FROM sales_records
  UNION ALL SELECT 'ITEM_CODE', 'string', count(*), count(item_code) FROM sales_records
  UNION ALL SELECT 'ITEM_DESCRIPTION', 'string', count(*), count(item_description) FROM sales_records
  UNION ALL SELECT 'ITEM_TYPE', 'string', count(*), count(item_type) FROM sales_records
  UNION ALL SELECT 'RETAIL_SALES', 'double', count(*), count(retail_sales) FROM sales_records
  UNION ALL SELECT 'RETAIL_TRANSFERS', 'double', count(*), count(retail_transfers) FROM sales_records
  UNION ALL SELECT 'WAREHOUSE_SALES', 'double', count(*), count(warehouse_sales) FROM sales_records
)
SELECT column_name, data_type, total_records - filled AS null_count, total_records
FROM filled
