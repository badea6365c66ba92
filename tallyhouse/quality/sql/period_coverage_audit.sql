WITH periods AS (
  SELECT
    year,
    month,
    (year, month) = (1900, 1) AS undated,
    CASE WHEN month BETWEEN 1 AND 12 AND NOT undated THEN year::BIGINT * 12 + month END AS number,
    count(*) AS total_records,
    count(*) FILTER (total_sales != 0) AS selling_records
  FROM {{cleaned_records}}
  GROUP BY year, month
),
compared AS (
  SELECT
    *,
    number - 1 - (SELECT max(number) FROM periods WHERE number < this.number) AS skipped,
    (SELECT total_records FROM periods WHERE number = this.number - 1) AS records_before
  FROM periods AS this
)
SELECT
  year, month, total_records, selling_records,
  skipped AS missing_months_before,
  CASE
    WHEN undated THEN 'undated'
    WHEN number IS NULL THEN 'not a calendar month'
    WHEN selling_records = 0 THEN 'no sales'
    WHEN skipped > 0 THEN 'after a gap'
    WHEN total_records * 2 < records_before THEN 'thin'
    ELSE 'ok'
  END AS finding
FROM compared
ORDER BY year, month
