WITH RECURSIVE records AS {{cleaned_records}},
named AS (SELECT DISTINCT item_code, supplier, item_description FROM records),
links AS (
  SELECT DISTINCT a.item_code, b.item_code AS neighbour
  FROM named AS a JOIN named AS b USING (supplier, item_description)
),
reach (item_code, origin) AS (
  SELECT DISTINCT item_code, item_code FROM named
  UNION
  SELECT l.neighbour, r.origin FROM reach AS r JOIN links AS l USING (item_code)
)
SELECT
  item_code,
  family,
  count(*) OVER (PARTITION BY family) AS family_codes,
  round(sold, 2)::DOUBLE AS item_sales,
  round(sum(sold) OVER (PARTITION BY family), 2)::DOUBLE AS family_sales
FROM (SELECT item_code, sum(total_sales) AS sold FROM records GROUP BY item_code)
JOIN (SELECT item_code, min(origin) AS family FROM reach GROUP BY item_code) USING (item_code)
