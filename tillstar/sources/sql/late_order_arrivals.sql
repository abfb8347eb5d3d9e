-- Orders that reached the extract more than an hour after they were placed.
, o AS (SELECT DISTINCT * FROM order_headers)
SELECT order_id, order_timestamp, ingested_at,
  CAST(floor(epoch_us(ingested_at - order_timestamp) / 1000000.0) AS BIGINT) AS delay_seconds
FROM o
WHERE order_timestamp IS NOT NULL AND ingested_at > order_timestamp + INTERVAL 1 HOUR
