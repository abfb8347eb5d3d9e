-- Sales by every combination of place, product and time levels; NULL stands for all.
SELECT b.region_name, b.branch_id, p.category_name, t.year, t.quarter, t.month,
  count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_key) AS customers,
  CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
FROM fact_retail f JOIN dim_branch b USING (branch_key) JOIN dim_product p USING (product_key) JOIN dim_time t USING (date_key)
GROUP BY ROLLUP (b.region_name, b.branch_id), ROLLUP (p.category_name), ROLLUP (t.year, t.quarter, t.month)
HAVING count(*) > 0
