WITH sums AS (
  SELECT year, item_type, sum(total_sales) AS sold
  FROM {{cleaned_records}}
  GROUP BY year, item_type, supplier
  HAVING sold > 0
),
shares AS (
  SELECT
    year, item_type,
    100 * sold::DOUBLE / (sum(sold) OVER (PARTITION BY year, item_type))::DOUBLE AS share,
    row_number() OVER (PARTITION BY year, item_type ORDER BY sold DESC) AS place
  FROM sums
)
SELECT
  year, item_type,
  count(*) AS suppliers,
  max(share) AS leader_percent,
  sum(share) FILTER (place <= 5) AS top5_percent,
  sum(share * share) AS concentration_index
FROM shares
GROUP BY year, item_type
