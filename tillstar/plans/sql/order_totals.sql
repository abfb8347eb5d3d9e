-- One value per order with its calendar year and ISO week.
SELECT f.order_id, t.year, t.week, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key
GROUP BY f.order_id, t.year, t.week
