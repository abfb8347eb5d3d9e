-- Customers by month of their first purchase, followed to the last month with sales.
, sale AS (SELECT customer_key, date_trunc('month', t.full_date) AS m, line_total FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key),
cohort AS (SELECT customer_key, min(m) AS c FROM sale GROUP BY customer_key),
size AS (SELECT c, count(*) AS customers FROM cohort GROUP BY c),
grid AS (SELECT c, customers, unnest(generate_series(c, (SELECT max(m) FROM sale), INTERVAL 1 MONTH)) AS m FROM size),
cell AS (
  SELECT c, m, count(DISTINCT s.customer_key) AS active, sum(line_total) AS revenue
  FROM sale s JOIN cohort USING (customer_key) GROUP BY c, m
)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', g.c, g.m) AS INTEGER) AS months_since, g.customers,
  coalesce(x.active, 0) AS active, coalesce(x.active, 0) / g.customers AS retention,
  CAST(coalesce(x.revenue, 0) AS DECIMAL(20, 2)) AS revenue
FROM grid g LEFT JOIN cell x ON x.c = g.c AND x.m = g.m
