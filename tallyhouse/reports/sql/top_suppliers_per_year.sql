SELECT
  year, supplier,
  sold::DOUBLE AS total_sales,
  (rank() OVER (PARTITION BY year ORDER BY sold DESC))::INTEGER AS supplier_rank
FROM (
  SELECT year, supplier, round(sum(total_sales), 2) AS sold FROM {{cleaned_records}} GROUP BY ALL
)
QUALIFY supplier_rank <= 5
ORDER BY year, supplier_rank, supplier NULLS LAST
