SELECT
  file_id,
  CASE WHEN len(names) > 0 THEN array_to_string(names, ',') END AS column_names,
  len(names)::INTEGER AS column_count,
  coalesce(array_to_string(absent, ','), '') AS missing_columns,
  status
FROM {{delivered_headers}}
