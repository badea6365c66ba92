WITH states AS (
  SELECT item_code, year, month, supplier, item_description, item_type
  FROM {{cleaned_records}}
  GROUP BY item_code, year, month, supplier, item_description, item_type
  QUALIFY 1 = row_number() OVER (
    PARTITION BY item_code, year, month
    ORDER BY count(*) DESC, supplier NULLS LAST, item_description NULLS LAST, item_type NULLS LAST
  )
),
islands AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY item_code ORDER BY year, month) AS step,
    row_number() OVER (
      PARTITION BY item_code, supplier, item_description, item_type ORDER BY year, month
    ) AS step_in_state
  FROM states
)
SELECT
  item_code,
  (row_number() OVER (PARTITION BY item_code ORDER BY min(step)))::INTEGER AS version,
  supplier, item_description, item_type,
  arg_min(year, step) AS from_year,
  arg_min(month, step) AS from_month,
  arg_max(year, step) AS to_year,
  arg_max(month, step) AS to_month,
  max(step) = max(max(step)) OVER (PARTITION BY item_code) AS is_current
FROM islands
GROUP BY item_code, supplier, item_description, item_type, step - step_in_state
