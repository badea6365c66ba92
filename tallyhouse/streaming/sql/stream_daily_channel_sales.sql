WITH days AS (
  SELECT
    posted_at::DATE AS posting_day,
    item_type,
    count(*) FILTER (NOT late) AS on_time_records,
    count(*) FILTER (late) AS late_records,
    round(coalesce(sum(retail_sales) FILTER (NOT late), 0), 2) AS retail,
    round(coalesce(sum(warehouse_sales) FILTER (NOT late), 0), 2) AS warehouse
  FROM (SELECT *, received_at > posted_at + INTERVAL 48 HOURS AS late FROM {{cleaned_postings}})
  WHERE posted_at IS NOT NULL
  GROUP BY posting_day, item_type
)
SELECT
  posting_day, item_type, on_time_records, late_records,
  retail::DOUBLE AS total_retail_sales,
  warehouse::DOUBLE AS total_warehouse_sales,
  round(
    ((retail * 100000000000)::HUGEINT // nullif(((retail + warehouse) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS retail_percentage
FROM days
