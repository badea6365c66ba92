-- The latest valid correction of each key, cleaned, and the key's number of valid corrections.
SELECT *, count(*) OVER (PARTITION BY year, month, supplier, item_code) AS corrections
FROM {{valid_corrections}}
QUALIFY 1 = row_number() OVER (
  PARTITION BY year, month, supplier, item_code ORDER BY issued_at DESC, correction_id DESC
)
