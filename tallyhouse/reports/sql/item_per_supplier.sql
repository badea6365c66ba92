SELECT
  supplier,
  count(DISTINCT item_code) AS distinct_items_supplied,
  count(DISTINCT item_type) AS distinct_item_types,
  round(sum(total_sales), 2)::DOUBLE AS total_sales_by_supplier
FROM {{cleaned_records}}
GROUP BY supplier
ORDER BY distinct_items_supplied DESC, supplier NULLS LAST
