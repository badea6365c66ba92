SELECT
  item_type,
  count(*) AS total_records,
  CASE WHEN count(DISTINCT sold) > 1 THEN regr_slope(moved, sold) END AS slope,
  CASE WHEN count(DISTINCT sold) > 1 THEN regr_intercept(moved, sold) END AS intercept,
  CASE
    WHEN count(DISTINCT sold) > 1 AND count(DISTINCT moved) > 1 THEN corr(moved, sold) ** 2
  END AS r_squared
FROM (SELECT item_type, retail_sales AS sold, retail_transfers AS moved FROM {{cleaned_records}})
GROUP BY item_type
