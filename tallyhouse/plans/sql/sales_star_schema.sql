-- Keys count the members in the order of their first load, and then of their text.
WITH loads AS (
  SELECT *, 0 AS load FROM {{cleaned_records}}
  UNION ALL BY NAME
  SELECT *, 1 AS load FROM {{cleaned_postings}}
),
dated AS (
  SELECT
    *,
    min(load) OVER (PARTITION BY supplier) AS supplier_load,
    min(load) OVER (PARTITION BY item_code, item_description, item_type) AS item_load
  FROM loads
)
SELECT
  year,
  month,
  dense_rank() OVER (ORDER BY supplier_load, supplier) AS supplier_key,
  dense_rank() OVER (ORDER BY item_load, item_code, item_description, item_type) AS item_key,
  supplier, item_code, item_description, item_type,
  sum(COLUMNS(['retail_sales', 'retail_transfers', 'warehouse_sales', 'total_sales']))::DOUBLE,
  count(*) AS total_records
FROM dated
GROUP BY year, month, supplier, item_code, item_description, item_type, supplier_load, item_load
