SELECT
  year, item_code, item_description, item_type, supplier,
  sold::DOUBLE AS total_sales,
  (rank() OVER (PARTITION BY year ORDER BY sold DESC))::INTEGER AS sales_rank
FROM (
  SELECT year, item_code, item_description, item_type, supplier, round(sum(total_sales), 2) AS sold
  FROM {{cleaned_records}}
  GROUP BY ALL
)
QUALIFY sales_rank <= 10
