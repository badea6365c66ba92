SELECT
  year, month,
  nullif(
    translate(
      regexp_replace(
        COLUMNS(['supplier', 'item_code', 'item_description', 'item_type']),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
      ),
      chr(10) || chr(13), '  '
    ),
    ''
  ),
  try_cast(
    COLUMNS(['retail_sales', 'retail_transfers', 'warehouse_sales']) AS DECIMAL(18, 6)
  )::DOUBLE
FROM sales_records
