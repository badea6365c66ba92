SELECT
  year, month, supplier, item_code, correction_id, is_deleted,
  CASE WHEN NOT is_deleted THEN total_sales::DOUBLE END AS total_sales,
  corrections
FROM {{winning_corrections}}
