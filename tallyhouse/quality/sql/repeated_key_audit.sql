WITH numbered AS (
  SELECT
    *,
    row_number() OVER (
      PARTITION BY
        year, month, supplier, item_code, item_description, item_type,
        retail_sales, retail_transfers, warehouse_sales
    ) AS occurrence
  FROM {{cleaned_records}}
)
SELECT
  year, month, supplier, item_code,
  count(*) AS total_records,
  count(*) FILTER (occurrence = 1) AS distinct_records,
  sum(n.total_sales)::DOUBLE AS total_sales,
  coalesce(sum(n.total_sales) FILTER (occurrence > 1), 0)::DOUBLE AS repeated_sales
FROM numbered AS n
GROUP BY year, month, supplier, item_code
HAVING count(*) > 1
