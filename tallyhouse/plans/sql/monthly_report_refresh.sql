-- The report as a full rebuild would give it.
WITH months AS (
  SELECT
    year, month,
    round(sum(total_sales), 2) AS sold,
    count(DISTINCT item_code) AS distinct_items_sold,
    count(*) AS total_records,
    count(record_id) AS feed_records
  FROM (FROM {{cleaned_records}} UNION ALL BY NAME FROM {{cleaned_postings}})
  GROUP BY year, month
)
SELECT
  year, month,
  sold::DOUBLE AS total_sales,
  distinct_items_sold, total_records, feed_records,
  (sum(sold) OVER (PARTITION BY year ORDER BY month))::DOUBLE AS cummulative_sales
FROM months
