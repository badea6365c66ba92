-- Compares all pairs. DuckDB's levenshtein counts bytes, so edits are spelled out by position.
WITH spellings AS (
  SELECT
    supplier,
    count(*) AS records,
    regexp_replace(upper(supplier), '[^\p{L}\p{Nd}]', '', 'g') AS form,
    [form[:place - 1] || form[place + 1:] FOR place IN range(1, length(form) + 1)] AS shortened
  FROM {{cleaned_records}}
  GROUP BY supplier
)
SELECT
  a.supplier AS supplier_a,
  b.supplier AS supplier_b,
  (a.form != b.form)::INTEGER AS distance,
  a.records AS records_a,
  b.records AS records_b
FROM spellings AS a
JOIN spellings AS b ON a.supplier < b.supplier
WHERE a.form != '' AND b.form != '' AND (
  list_contains(a.shortened, b.form)
  OR list_contains(b.shortened, a.form)
  OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
)
