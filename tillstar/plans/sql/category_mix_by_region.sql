-- Revenue of each category per region and its share of the region's revenue.
, rc AS (
  SELECT b.region_name, p.category_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
  FROM fact_retail f
  JOIN dim_branch b ON b.branch_key = f.branch_key
  JOIN dim_product p ON p.product_key = f.product_key
  GROUP BY b.region_name, p.category_name
)
SELECT region_name, category_name, revenue,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY region_name) AS DOUBLE) AS share
FROM rc
ORDER BY region_name, revenue DESC, category_name
