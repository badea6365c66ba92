WITH issued AS (
  SELECT
    year, supplier,
    sum(total_sales) AS sold,
    rank() OVER (PARTITION BY year ORDER BY sum(total_sales) DESC) AS place
  FROM {{cleaned_records}}
  GROUP BY year, supplier
),
restated AS (
  SELECT
    year, supplier,
    sum(total_sales) AS sold,
    rank() OVER (PARTITION BY year ORDER BY sum(total_sales) DESC) AS place
  FROM {{corrected_records}}
  GROUP BY year, supplier
)
SELECT
  coalesce(i.year, r.year) AS year,
  coalesce(i.supplier, r.supplier) AS supplier,
  i.sold::DOUBLE AS sales_before,
  r.sold::DOUBLE AS sales_after,
  i.place::INTEGER AS rank_before,
  r.place::INTEGER AS rank_after
FROM issued AS i
FULL JOIN restated AS r ON r.year = i.year AND r.supplier IS NOT DISTINCT FROM i.supplier
WHERE i.sold IS DISTINCT FROM r.sold OR i.place IS DISTINCT FROM r.place
