-- Units and revenue per calendar year, month and category of the version sold.
SELECT t.year, t.month, p.category_name,
  CAST(sum(f.quantity) AS BIGINT) AS units_sold, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_retail f
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_time t ON t.date_key = f.date_key
GROUP BY t.year, t.month, p.category_name
ORDER BY p.category_name, t.year, t.month
