-- Revenue per rep, calendar year and quarter; no-rep sales form NULL groups.
SELECT e.employee_id, e.first_name, e.last_name, t.year, t.quarter,
  CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
FROM fact_retail f
LEFT JOIN dim_employee e ON e.employee_key = f.employee_key
JOIN dim_time t ON t.date_key = f.date_key
GROUP BY e.employee_id, e.first_name, e.last_name, t.year, t.quarter
ORDER BY e.employee_id ASC NULLS LAST, t.year DESC, t.quarter ASC
