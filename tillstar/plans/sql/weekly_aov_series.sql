-- Weekly average order value labelled by year and week.
, ot AS (
  SELECT f.order_id, t.year, t.week, sum(f.line_total) AS total_revenue
  FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key
  GROUP BY f.order_id, t.year, t.week
),
w AS (SELECT year, week, CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_order_value FROM ot GROUP BY year, week)
SELECT printf('%d-W%02d', year, week) AS period, avg_order_value FROM w ORDER BY year, week
