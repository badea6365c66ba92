SELECT * EXCLUDE (next_month_sales, next_growth)
FROM {{month_growth_lead}}
ORDER BY year, month
