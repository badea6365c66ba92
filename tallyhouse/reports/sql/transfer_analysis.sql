SELECT
  item_type,
  round(sum(retail_transfers), 2)::DOUBLE AS total_retail_transfers,
  count(*) AS transfer_records,
  round(
    ((sum(retail_transfers) * 1000000000)::HUGEINT // nullif((count(*) * 1000000)::HUGEINT, 0))
    ::DECIMAL(33, 0) * 0.001, 2
  )::DOUBLE AS avg_transfers_per_record
FROM {{cleaned_records}}
WHERE retail_transfers > 0
GROUP BY item_type
ORDER BY total_retail_transfers DESC, item_type NULLS LAST
