SELECT
  year, item_type, total_records,
  totals[(25 * total_records + 99) // 100]::DOUBLE AS p25,
  totals[(50 * total_records + 99) // 100]::DOUBLE AS p50,
  totals[(75 * total_records + 99) // 100]::DOUBLE AS p75,
  totals[(90 * total_records + 99) // 100]::DOUBLE AS p90,
  totals[(99 * total_records + 99) // 100]::DOUBLE AS p99
FROM (
  SELECT
    year, item_type, count(*) AS total_records, list(total_sales ORDER BY total_sales) AS totals
  FROM {{cleaned_records}}
  GROUP BY year, item_type
)
