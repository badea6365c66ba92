SELECT * EXCLUDE (line_number) REPLACE (
  retail_sales::DOUBLE AS retail_sales,
  retail_transfers::DOUBLE AS retail_transfers,
  warehouse_sales::DOUBLE AS warehouse_sales
)
FROM {{delivered_records}}
