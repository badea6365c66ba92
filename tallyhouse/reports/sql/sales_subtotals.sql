SELECT
  coalesce(nullif(concat_ws(',',
    CASE WHEN grouping(year) = 0 THEN 'year' END,
    CASE WHEN grouping(item_type) = 0 THEN 'item_type' END,
    CASE WHEN grouping(supplier) = 0 THEN 'supplier' END
  ), ''), 'all') AS grouped_by,
  year, item_type, supplier,
  round(sum(retail_sales), 2)::DOUBLE AS total_retail_sales,
  round(sum(warehouse_sales), 2)::DOUBLE AS total_warehouse_sales,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  count(DISTINCT item_code) AS distinct_items,
  count(*) AS total_records
FROM {{cleaned_records}}
GROUP BY CUBE (year, item_type, supplier)
HAVING count(*) > 0
