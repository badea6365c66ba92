-- The data lines of the usable files, with the sales columns bound by name and still as text.
SELECT
  file_id,
  line_number,
  fields[list_position(names, 'YEAR')] AS year,
  fields[list_position(names, 'MONTH')] AS month,
  fields[list_position(names, 'SUPPLIER')] AS supplier,
  fields[list_position(names, 'ITEM_CODE')] AS item_code,
  fields[list_position(names, 'ITEM_DESCRIPTION')] AS item_description,
  fields[list_position(names, 'ITEM_TYPE')] AS item_type,
  fields[list_position(names, 'RETAIL_SALES')] AS retail_sales,
  fields[list_position(names, 'RETAIL_TRANSFERS')] AS retail_transfers,
  fields[list_position(names, 'WAREHOUSE_SALES')] AS warehouse_sales
FROM {{delivered_lines}}
JOIN {{delivered_headers}} USING (file_id)
WHERE status = 'ok' AND line_number > 1
