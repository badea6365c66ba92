-- The books are drawn up in full for every date, and once for the time before any change.
WITH dates AS (
  SELECT last_day(received_at::DATE) + 1 AS as_of FROM sales_feed
  UNION SELECT last_day(issued_at::DATE) + 1 FROM sales_corrections
  UNION SELECT '-infinity'::DATE
),
winners AS (
  SELECT *
  FROM dates JOIN {{valid_corrections}} ON issued_at < as_of
  QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, year, month, supplier, item_code ORDER BY issued_at DESC, correction_id DESC
  )
),
books AS (
  SELECT as_of, year, month, item_code, total_sales
  FROM dates AS d, {{cleaned_records}} AS r
  WHERE NOT EXISTS (
    FROM winners AS w
    WHERE w.as_of = d.as_of AND w.year = r.year AND w.month = r.month
      AND w.item_code = r.item_code AND w.supplier IS NOT DISTINCT FROM r.supplier
  )
  UNION ALL
  SELECT as_of, year, month, item_code, total_sales FROM winners WHERE NOT is_deleted
  UNION ALL
  SELECT as_of, year, month, item_code, total_sales
  FROM dates JOIN {{cleaned_postings}} ON received_at < as_of
),
listed AS (
  SELECT DISTINCT d.as_of, year, month FROM dates AS d JOIN books AS b ON b.as_of <= d.as_of
),
figures AS (
  SELECT
    as_of, year, month,
    count(item_code) AS total_records,
    count(DISTINCT item_code) AS distinct_items_sold,
    coalesce(sum(total_sales), 0) AS sales
  FROM listed LEFT JOIN books USING (as_of, year, month)
  GROUP BY as_of, year, month
)
SELECT
  * EXCLUDE (sales),
  sales::DOUBLE AS total_sales,
  (sales - coalesce(lag(sales) OVER (PARTITION BY year, month ORDER BY as_of), 0))::DOUBLE
    AS revision
FROM figures
QUALIFY isfinite(as_of)
