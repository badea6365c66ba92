SELECT
  supplier, item_type,
  round(sum(s.total_sales), 2)::DOUBLE AS total_sales,
  count(DISTINCT item_code) AS distinct_items,
  round(
    ((sum(s.total_sales) * 1000000000)::HUGEINT // nullif((count(*) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS avg_sales_per_item
FROM {{cleaned_records}} AS s
GROUP BY supplier, item_type
ORDER BY total_sales DESC, supplier NULLS LAST, item_type NULLS LAST
LIMIT 20
