-- Revenue per region name, highest first.
SELECT b.region_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key
GROUP BY b.region_name
ORDER BY revenue DESC
