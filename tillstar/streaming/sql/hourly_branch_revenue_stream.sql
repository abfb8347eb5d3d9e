-- Revenue per branch and clock hour of the lines whose order arrived before the hour's end plus one hour.
, lines AS (
  SELECT o.branch_id, date_trunc('hour', o.order_timestamp) AS window_start, o.ingested_at,
    CAST(i.quantity * i.unit_price AS DECIMAL(10, 2)) AS line_total
  FROM clean_order_items i JOIN clean_order_headers o ON o.order_id = i.order_id
)
SELECT branch_id, window_start, CAST(sum(line_total) AS DECIMAL(20, 2)) AS revenue, count(*) AS lines
FROM lines WHERE ingested_at < window_start + INTERVAL 2 HOUR
GROUP BY branch_id, window_start
