-- Quarterly revenue of the reps carrying the first label of the directory.
, rq AS (
  SELECT e.employee_id, e.first_name || ' ' || e.last_name AS rep, t.year, t.quarter,
    CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS revenue
  FROM fact_retail f
  JOIN dim_employee e ON e.employee_key = f.employee_key
  JOIN dim_time t ON t.date_key = f.date_key
  GROUP BY e.employee_id, e.first_name, e.last_name, t.year, t.quarter
),
chosen AS (SELECT min(rep COLLATE "binary") AS rep FROM rq)
SELECT employee_id, rq.rep, printf('%d Q%d', year, quarter) AS period, revenue
FROM rq JOIN chosen ON chosen.rep = rq.rep
ORDER BY employee_id, year DESC, quarter
