-- The clean history after all restatements, with exact amounts.
WITH winners AS {{winning_corrections}}
SELECT * EXCLUDE (year_month, net_retail_sales), NULL::BIGINT AS correction_id
FROM {{cleaned_records}} AS r
WHERE NOT EXISTS (
  FROM winners AS w
  WHERE w.year = r.year AND w.month = r.month AND w.item_code = r.item_code
    AND w.supplier IS NOT DISTINCT FROM r.supplier
)
UNION ALL
SELECT
  year, month, supplier, item_code, item_description, item_type,
  retail_sales, retail_transfers, warehouse_sales, total_sales, correction_id
FROM winners
WHERE NOT is_deleted
