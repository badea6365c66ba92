WITH header_columns AS (
  SELECT file_id, generate_subscripts(names, 1)::INTEGER AS column_position, unnest(names) AS name
  FROM {{delivered_headers}}
  WHERE status = 'ok'
),
cells AS (
  SELECT c.*, l.fields[c.column_position] AS cell
  FROM header_columns AS c
  LEFT JOIN {{delivered_lines}} AS l ON l.file_id = c.file_id AND l.line_number > 1
)
SELECT
  file_id,
  column_position,
  name AS column_name,
  {{inferred_type}} AS inferred_type
FROM cells
GROUP BY file_id, column_position, name
