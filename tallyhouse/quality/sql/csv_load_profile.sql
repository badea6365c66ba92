WITH texts AS (
  SELECT count(*) AS total_records, count(COLUMNS(* EXCLUDE (file_id, line_number)))
  FROM {{delivered_texts}}
),
typed AS (SELECT count(COLUMNS(* EXCLUDE (file_id, line_number))) FROM {{delivered_records}})
SELECT
  upper(name) AS column_name,
  CASE
    WHEN name IN ('year', 'month') THEN 'int'
    WHEN name IN ('retail_sales', 'retail_transfers', 'warehouse_sales') THEN 'double'
    ELSE 'string'
  END AS data_type,
  total_records,
  total_records - filled AS null_count,
  filled - parsed AS unparsed_count
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE total_records) INTO NAME name VALUE filled)
JOIN (UNPIVOT typed ON COLUMNS(*) INTO NAME name VALUE parsed) USING (name)
