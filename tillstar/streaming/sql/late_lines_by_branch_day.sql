-- Lines whose order arrived after the window's end plus one hour, per branch and day.
, lines AS (
  SELECT o.branch_id, date_trunc('hour', o.order_timestamp) AS window_start, o.ingested_at,
    CAST(i.quantity * i.unit_price AS DECIMAL(10, 2)) AS line_total
  FROM clean_order_items i JOIN clean_order_headers o ON o.order_id = i.order_id
)
SELECT branch_id, CAST(window_start AS DATE) AS day, count(*) AS late_lines,
  CAST(sum(line_total) AS DECIMAL(20, 2)) AS late_revenue
FROM lines WHERE ingested_at >= window_start + INTERVAL 2 HOUR
GROUP BY branch_id, CAST(window_start AS DATE)
