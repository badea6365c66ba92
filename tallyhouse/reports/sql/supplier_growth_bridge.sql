WITH records AS {{cleaned_records}},
years AS (SELECT DISTINCT year FROM records WHERE year::BIGINT - 1 IN (SELECT year FROM records)),
items AS (
  SELECT
    y.year, r.supplier,
    bool_or(r.year = y.year) AS in_later,
    bool_or(r.year < y.year) AS in_earlier,
    sum(CASE WHEN r.year = y.year THEN r.total_sales ELSE -r.total_sales END) AS change
  FROM years AS y
  JOIN records AS r ON r.year BETWEEN y.year - 1 AND y.year
  GROUP BY y.year, r.supplier, r.item_code
)
SELECT
  year, supplier,
  count(*) FILTER (NOT in_earlier) AS new_items,
  count(*) FILTER (in_earlier AND in_later) AS kept_items,
  count(*) FILTER (NOT in_later) AS dropped_items,
  coalesce(sum(change) FILTER (NOT in_earlier), 0)::DOUBLE AS new_change,
  coalesce(sum(change) FILTER (in_earlier AND in_later), 0)::DOUBLE AS kept_change,
  coalesce(sum(change) FILTER (NOT in_later), 0)::DOUBLE AS dropped_change,
  sum(change)::DOUBLE AS sales_change
FROM items
GROUP BY year, supplier
