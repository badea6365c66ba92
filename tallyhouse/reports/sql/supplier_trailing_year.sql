WITH records AS (
  SELECT supplier, year, month, year::BIGINT * 12 + month AS period, item_code, total_sales
  FROM {{cleaned_records}}
  WHERE month BETWEEN 1 AND 12
)
SELECT
  p.supplier, p.year, p.month,
  round(sum(r.total_sales) FILTER (r.period = p.period), 2)::DOUBLE AS monthly_sales,
  round(sum(r.total_sales), 2)::DOUBLE AS trailing_sales,
  count(DISTINCT r.item_code) AS trailing_items,
  count(DISTINCT r.period)::INTEGER AS active_months
FROM (SELECT DISTINCT supplier, year, month, period FROM records) AS p
JOIN records AS r
  ON r.supplier IS NOT DISTINCT FROM p.supplier AND r.period BETWEEN p.period - 11 AND p.period
GROUP BY p.supplier, p.year, p.month
