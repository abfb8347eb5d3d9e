-- Branch revenue against the mean revenue of the selling branches of its region.
, br AS (
  SELECT b.branch_id, b.region_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
  FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key
  GROUP BY b.branch_id, b.region_name
)
SELECT branch_id, region_name, revenue,
  CAST(avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY region_name) AS DOUBLE) AS region_avg_revenue,
  revenue * count(*) OVER (PARTITION BY region_name) > sum(revenue) OVER (PARTITION BY region_name) AS above
FROM br
