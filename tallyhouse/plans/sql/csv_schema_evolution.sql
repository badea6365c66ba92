WITH cells AS (
  SELECT file_id, line_number, unnest(names) AS name, unnest(fields[1:len(names)]) AS cell
  FROM {{delivered_lines}} JOIN {{delivered_headers}} USING (file_id)
  WHERE status = 'ok' AND line_number > 1
),
extra_cells AS (
  FROM cells
  WHERE cell IS NOT NULL AND name NOT IN (
    '', 'YEAR', 'MONTH', 'SUPPLIER', 'ITEM_CODE', 'ITEM_DESCRIPTION', 'ITEM_TYPE',
    'RETAIL_SALES', 'RETAIL_TRANSFERS', 'WAREHOUSE_SALES'
  )
),
types AS (
  SELECT name, {{inferred_type}} AS kind FROM extra_cells GROUP BY name
),
listed AS (
  SELECT
    file_id,
    line_number,
    string_agg(
      name || ':' || kind || '=' || CASE
        WHEN kind LIKE '%int' THEN cell::BIGINT::VARCHAR
        WHEN kind = 'double' THEN replace(cell::DOUBLE::VARCHAR, 'e+', '.0E')
        ELSE cell
      END,
      ';' ORDER BY name
    ) AS extras
  FROM extra_cells JOIN types USING (name)
  GROUP BY file_id, line_number
),
clean AS (
  SELECT
    file_id, line_number, year, month, supplier, item_code, item_description, item_type,
    coalesce(COLUMNS(['retail_sales', 'retail_transfers', 'warehouse_sales']), 0)::DECIMAL(19, 6)
  FROM {{delivered_records}}
  WHERE item_code IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
SELECT
  file_id, year, month, supplier, item_code, item_description, item_type,
  COLUMNS(['retail_sales', 'retail_transfers', 'warehouse_sales'])::DOUBLE,
  (retail_sales + warehouse_sales)::DOUBLE AS total_sales,
  year || '-' || month AS year_month,
  (retail_sales - retail_transfers)::DOUBLE AS net_retail_sales,
  coalesce(extras, '') AS extras,
  rank() OVER (PARTITION BY year ORDER BY retail_sales + warehouse_sales DESC) <= 10
    AS is_top_record
FROM clean LEFT JOIN listed USING (file_id, line_number)
