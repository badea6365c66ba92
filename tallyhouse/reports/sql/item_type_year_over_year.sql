WITH months AS (
  SELECT item_type, year, month, round(sum(total_sales), 2) AS sold
  FROM {{cleaned_records}}
  GROUP BY ALL
)
SELECT
  m.item_type, m.year, m.month,
  m.sold::DOUBLE AS monthly_sales,
  b.sold::DOUBLE AS last_year_sales,
  round(
    (((m.sold - b.sold) * 100000000000)::HUGEINT // nullif((b.sold * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS yoy_growth
FROM months AS m
LEFT JOIN months AS b
  ON b.item_type IS NOT DISTINCT FROM m.item_type
  AND b.month = m.month
  AND b.year = m.year::BIGINT - 1
