-- Totals that must agree across the fact and the reports.
SELECT
  (SELECT count(*) FROM fact_retail) AS fact_rows,
  (SELECT count(*) FROM clean_order_items) AS kept_lines,
  (SELECT CAST(sum(quantity) AS BIGINT) FROM fact_retail) AS total_units,
  (SELECT CAST(sum(line_total) AS DECIMAL(20, 2)) FROM fact_retail) AS total_revenue,
  (SELECT CAST(sum(line_total) AS DECIMAL(20, 2)) FROM fact_retail f JOIN dim_product p ON p.product_key = f.product_key
     JOIN dim_time t ON t.date_key = f.date_key) AS category_monthly_revenue,
  (SELECT CAST(sum(line_total) AS DECIMAL(20, 2)) FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key)
     AS branch_revenue,
  (SELECT CAST(sum(line_total) AS DECIMAL(20, 2)) FROM fact_retail f JOIN dim_branch b ON b.branch_key = f.branch_key)
     AS region_revenue,
  (SELECT CAST(sum(line_total) AS DECIMAL(20, 2)) FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key)
     AS rep_quarterly_revenue
