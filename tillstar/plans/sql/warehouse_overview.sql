-- Headline counts of the dashboard.
SELECT
  (SELECT count(DISTINCT order_id) FROM fact_retail) AS orders,
  (SELECT count(*) FROM fact_retail) AS order_lines,
  (SELECT count(DISTINCT product_id) FROM dim_product) AS products,
  (SELECT count(*) FROM dim_branch) AS branches
