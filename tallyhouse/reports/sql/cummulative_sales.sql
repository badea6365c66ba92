SELECT
  year, month,
  sold::DOUBLE AS monthly_sales,
  (sum(sold) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS cummulative_sales
FROM (SELECT year, month, round(sum(total_sales), 2) AS sold FROM {{cleaned_records}} GROUP BY ALL)
ORDER BY year, month
