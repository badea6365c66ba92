-- The data lines of the usable files in their declared types, with exact amounts.
SELECT
  file_id,
  line_number,
  try_cast(regexp_extract(COLUMNS(['year', 'month']), '^[+-]?\d+$') AS INTEGER),
  supplier, item_code, item_description, item_type,
  try_cast(
    regexp_extract(
      COLUMNS(['retail_sales', 'retail_transfers', 'warehouse_sales']),
      '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ) AS DECIMAL(18, 6)
  )
FROM {{delivered_texts}}
