SELECT
  item_code, item_description, item_type, supplier,
  round(sum(total_sales), 2)::DOUBLE AS total_sales
FROM {{cleaned_records}}
GROUP BY item_code, item_description, item_type, supplier
ORDER BY
  total_sales,
  item_code, item_description NULLS LAST, item_type NULLS LAST, supplier NULLS LAST
LIMIT 10
