WITH RECURSIVE records AS (SELECT * FROM {{cleaned_records}} WHERE supplier IS NOT NULL),
supplied AS (SELECT DISTINCT supplier, item_code FROM records),
links AS (
  SELECT DISTINCT a.supplier, b.supplier AS neighbour
  FROM supplied AS a JOIN supplied AS b USING (item_code)
),
reach (supplier, origin) AS (
  SELECT supplier, supplier FROM links GROUP BY supplier HAVING supplier = min(neighbour)
  UNION
  SELECT l.neighbour, r.origin FROM reach AS r JOIN links AS l USING (supplier)
)
SELECT
  supplier,
  network,
  count(*) OVER (PARTITION BY network) AS network_suppliers,
  round(sold, 2)::DOUBLE AS supplier_sales,
  round(sum(sold) OVER (PARTITION BY network), 2)::DOUBLE AS network_sales
FROM (SELECT supplier, sum(total_sales) AS sold FROM records GROUP BY supplier)
JOIN (SELECT supplier, min(origin) AS network FROM reach GROUP BY supplier) USING (supplier)
