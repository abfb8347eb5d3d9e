-- Row count of each of the seven dashboard reports.
, ot AS (
  SELECT f.order_id, t.year, t.week FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key
  GROUP BY f.order_id, t.year, t.week
),
clv AS (
  SELECT f.customer_key, c.customer_id, sum(f.line_total) AS total_purchase
  FROM fact_retail f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY f.customer_key, c.customer_id
),
top AS (
  SELECT customer_key FROM (SELECT *, ntile(10) OVER (ORDER BY total_purchase DESC, customer_id) AS d FROM clv) t
  WHERE d = 1
)
SELECT 'category_monthly_sales' AS report_name, count(*) AS rows FROM (
  SELECT 1 FROM fact_retail f JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_time t ON t.date_key = f.date_key GROUP BY t.year, t.month, p.category_name)
UNION ALL SELECT 'branch_revenue', count(DISTINCT b.branch_id)
  FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key
UNION ALL SELECT 'region_revenue', count(DISTINCT b.region_name)
  FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key
UNION ALL SELECT 'top_decile_category_mix', count(DISTINCT p.category_name)
  FROM fact_retail f JOIN top ON top.customer_key = f.customer_key JOIN dim_product p ON p.product_key = f.product_key
UNION ALL SELECT 'weekly_avg_order_value', count(*) FROM (SELECT DISTINCT year, week FROM ot)
UNION ALL SELECT 'unsold_products', count(*) FROM dim_product p CROSS JOIN dim_branch b
  WHERE NOT EXISTS (SELECT 1 FROM fact_retail f WHERE f.product_key = p.product_key AND f.branch_key = b.branch_key)
UNION ALL SELECT 'rep_quarterly_revenue', count(*) FROM (
  SELECT 1 FROM fact_retail f LEFT JOIN dim_employee e ON e.employee_key = f.employee_key
  JOIN dim_time t ON t.date_key = f.date_key GROUP BY e.employee_id, e.first_name, e.last_name, t.year, t.quarter)
