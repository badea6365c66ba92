SELECT * REPLACE (
  retail_sales::DOUBLE AS retail_sales,
  retail_transfers::DOUBLE AS retail_transfers,
  warehouse_sales::DOUBLE AS warehouse_sales,
  total_sales::DOUBLE AS total_sales
)
FROM {{corrected_records}}
