-- The non-blank lines of each delivered file, numbered from 1 and split into fields.
WITH files AS (
  SELECT
    file_id,
    [line FOR line IN string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))
      IF regexp_matches(line, '[^[:space:]]')] AS lines
  FROM sales_csv_files
),
pieces AS (
  SELECT
    file_id,
    generate_subscripts(lines, 1) AS line_number,
    regexp_extract_all(
      unnest(lines) || ',', '[[:space:]]*("(?:[^"\\]|\\.)*"|[^,]*?)[[:space:]]*,', 1
    ) AS pieces
  FROM files
)
SELECT
  file_id,
  line_number,
  [nullif(
    CASE WHEN piece[1] = '"' THEN regexp_replace(piece[2:-2], '\\(["\\])', '\1', 'g') ELSE piece END,
    ''
  ) FOR piece IN pieces] AS fields
FROM pieces
