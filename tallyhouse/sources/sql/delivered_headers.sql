-- Each delivered file with its normalised column names and whether it can be loaded.
WITH headers AS (
  SELECT
    f.file_id, f.file_name, f.delivered_at,
    [upper(replace(regexp_replace(coalesce(name, ''), '^\s+|\s+$', '', 'g'), ' ', '_'))
      FOR name IN coalesce(l.fields, [])] AS names
  FROM sales_csv_files AS f
  LEFT JOIN {{delivered_lines}} AS l ON l.file_id = f.file_id AND l.line_number = 1
)
SELECT
  *,
  [name FOR name IN [
    'YEAR', 'MONTH', 'SUPPLIER', 'ITEM_CODE', 'ITEM_DESCRIPTION', 'ITEM_TYPE',
    'RETAIL_SALES', 'RETAIL_TRANSFERS', 'WAREHOUSE_SALES'
  ] IF NOT list_contains(names, name)] AS absent,
  CASE
    WHEN len(names) = 0 THEN 'empty'
    WHEN list_unique(names) < len(names) THEN 'collision'
    WHEN len(absent) > 0 THEN 'missing'
    ELSE 'ok'
  END AS status
FROM headers
