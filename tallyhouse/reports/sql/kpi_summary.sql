SELECT
  sum(total_sales)::DOUBLE AS overall_sales,
  count(DISTINCT item_code) AS distinct_items,
  count(DISTINCT supplier) AS distinct_suppliers
FROM {{cleaned_records}}
