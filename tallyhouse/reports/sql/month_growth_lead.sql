WITH months AS (
  SELECT
    year, month, year_month,
    round(sum(total_sales), 2) AS sold,
    lag(sold) OVER (ORDER BY year, month) AS earlier,
    lead(sold) OVER (ORDER BY year, month) AS later
  FROM {{cleaned_records}}
  GROUP BY year, month, year_month
)
SELECT
  year, month, year_month,
  sold::DOUBLE AS monthly_sales,
  earlier::DOUBLE AS prev_month_sales,
  round(
    (((sold - earlier) * 100000000000)::HUGEINT // nullif((earlier * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS mom_growth,
  later::DOUBLE AS next_month_sales,
  round(
    (((later - sold) * 100000000000)::HUGEINT // nullif((sold * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS next_growth
FROM months
ORDER BY year, month
