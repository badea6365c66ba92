SELECT
  item_code, year,
  round(sum(total_sales), 2)::DOUBLE AS year_to_date_sales,
  round(sum(net_retail_sales), 2)::DOUBLE AS net_retail_sales,
  count(*) AS total_records,
  count(DISTINCT month)::INTEGER AS active_months,
  list(supplier ORDER BY month, received_at, record_id)[-1] AS latest_supplier
FROM {{cleaned_postings}}
GROUP BY item_code, year
