SELECT
  year, month, supplier, item_code, item_description, item_type,
  retail_sales::DOUBLE AS retail_sales,
  retail_transfers::DOUBLE AS retail_transfers,
  warehouse_sales::DOUBLE AS warehouse_sales,
  s.total_sales::DOUBLE AS total_sales,
  year_month,
  net_retail_sales::DOUBLE AS net_retail_sales,
  rank() OVER (PARTITION BY year ORDER BY s.total_sales DESC) AS sales_rank,
  dense_rank() OVER (PARTITION BY year ORDER BY s.total_sales DESC) AS sales_dense_rank,
  -- Any order among equal totals is right; this is one of them.
  row_number() OVER (
    PARTITION BY year
    ORDER BY
      s.total_sales DESC, month, supplier NULLS LAST, item_code, item_description NULLS LAST,
      item_type NULLS LAST, s.retail_sales, s.retail_transfers
  ) AS sales_row_number
FROM {{cleaned_records}} AS s
