WITH dated AS (
  FROM {{cleaned_records}} WHERE (year, month) != (1900, 1)
),
launches AS (
  SELECT item_code, min(year) AS launch_year FROM dated GROUP BY item_code
),
cohorts AS (
  SELECT launch_year, count(*) AS launched_items FROM launches GROUP BY launch_year
)
SELECT
  launch_year,
  year,
  count(DISTINCT item_code) AS active_items,
  round(sum(total_sales), 2)::DOUBLE AS total_sales,
  launched_items,
  round((active_items * 100000 // launched_items) * 0.001, 2)::DOUBLE AS retention_percent
FROM dated
JOIN launches USING (item_code)
JOIN cohorts USING (launch_year)
GROUP BY launch_year, year, launched_items
