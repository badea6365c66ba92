WITH amounts AS (
  SELECT year, item_type, 'retail' AS channel, retail_sales AS amount FROM {{cleaned_records}}
  UNION ALL
  SELECT year, item_type, 'warehouse', warehouse_sales FROM {{cleaned_records}}
),
totals AS (
  SELECT
    year, item_type, channel,
    sum(greatest(amount, 0)) AS gross,
    -sum(least(amount, 0)) AS returned,
    count(*) FILTER (amount < 0) AS return_records
  FROM amounts
  GROUP BY year, item_type, channel
)
SELECT
  year, item_type, channel,
  round(gross, 2)::DOUBLE AS gross_sales,
  round(returned, 2)::DOUBLE AS returned_sales,
  return_records,
  round(
    ((returned * 100000000000)::HUGEINT // nullif((gross * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS return_percent
FROM totals
