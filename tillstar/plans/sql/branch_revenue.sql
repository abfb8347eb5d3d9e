-- Revenue per branch with sales, highest first.
SELECT b.branch_id, b.region_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key
GROUP BY b.branch_id, b.region_name
ORDER BY revenue DESC
