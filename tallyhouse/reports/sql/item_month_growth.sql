WITH months AS (
  SELECT
    item_code, year, month,
    round(sum(total_sales), 2) AS sold,
    lag(sold) OVER (PARTITION BY item_code ORDER BY year, month) AS earlier
  FROM {{cleaned_records}}
  GROUP BY item_code, year, month
)
SELECT
  item_code, year, month,
  sold::DOUBLE AS monthly_sales,
  earlier::DOUBLE AS prev_month_sales,
  round(
    (((sold - earlier) * 100000000000)::HUGEINT // nullif((earlier * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS mom_growth,
  (sum(sold) OVER (PARTITION BY item_code, year ORDER BY month))::DOUBLE AS year_to_date_sales
FROM months
