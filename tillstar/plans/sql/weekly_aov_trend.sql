-- Week-over-week change of the average order value.
, ot AS (
  SELECT f.order_id, t.year, t.week, sum(f.line_total) AS total_revenue
  FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key
  GROUP BY f.order_id, t.year, t.week
),
w AS (SELECT year, week, CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_order_value FROM ot GROUP BY year, week)
SELECT year, week, avg_order_value,
  lag(avg_order_value) OVER (ORDER BY year, week) AS prev_avg_order_value,
  avg_order_value - lag(avg_order_value) OVER (ORDER BY year, week) AS change
FROM w ORDER BY year, week
