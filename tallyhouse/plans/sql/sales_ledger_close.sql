WITH parts AS (
  SELECT 'history' AS part, year, month, item_code, total_sales FROM {{cleaned_records}}
  UNION ALL
  SELECT if(correction_id IS NULL, 'kept', 'restated'), year, month, item_code, total_sales
  FROM {{corrected_records}}
  UNION ALL
  SELECT 'posted', year, month, item_code, total_sales FROM {{cleaned_postings}}
)
SELECT
  year,
  month,
  count(*) FILTER (part = 'history') AS history_records,
  sum(if(part = 'history', total_sales, 0))::DOUBLE AS history_sales,
  history_records - count(*) FILTER (part = 'kept') AS removed_records,
  sum(CASE part WHEN 'history' THEN total_sales WHEN 'kept' THEN -total_sales ELSE 0 END)::DOUBLE
    AS removed_sales,
  count(*) FILTER (part = 'restated') AS restated_records,
  sum(if(part = 'restated', total_sales, 0))::DOUBLE AS restated_sales,
  count(*) FILTER (part = 'posted') AS posted_records,
  sum(if(part = 'posted', total_sales, 0))::DOUBLE AS posted_sales,
  count(*) FILTER (part != 'history') AS closing_records,
  sum(if(part != 'history', total_sales, 0))::DOUBLE AS closing_sales,
  count(DISTINCT item_code) FILTER (part != 'history') AS closing_items
FROM parts
GROUP BY year, month
