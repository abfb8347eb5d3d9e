-- Revenue and units per category over all purchases of the top-decile customers.
, clv AS (
  SELECT f.customer_key, c.customer_id, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_purchase
  FROM fact_retail f JOIN dim_customer c ON c.customer_key = f.customer_key
  GROUP BY f.customer_key, c.customer_id
),
top AS (
  SELECT customer_key FROM (
    SELECT *, ntile(10) OVER (ORDER BY total_purchase DESC, customer_id) AS decile FROM clv
  ) t WHERE decile = 1
)
SELECT p.category_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(sum(f.quantity) AS BIGINT) AS total_units
FROM fact_retail f
JOIN top ON top.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category_name
ORDER BY total_revenue DESC
