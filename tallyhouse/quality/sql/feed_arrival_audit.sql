WITH deliveries AS (
  SELECT *, epoch_us(received_at) - epoch_us(posted_at) AS delay_micros FROM sales_feed
)
SELECT
  received_at::DATE AS arrival_day,
  count(DISTINCT record_id) AS postings,
  count(*) - count(DISTINCT record_id) AS redeliveries,
  count(DISTINCT record_id) FILTER (item_code IS NULL OR year IS NULL OR month IS NULL)
    AS incomplete_postings,
  count(DISTINCT record_id) FILTER (posted_at IS NULL) AS untimed_postings,
  count(DISTINCT record_id) FILTER (delay_micros < 0) AS early_postings,
  count(DISTINCT record_id) FILTER (delay_micros > 48 * 3600000000) AS late_postings,
  max(delay_micros) // 60000000 AS longest_delay_minutes
FROM deliveries
GROUP BY arrival_day
