-- Distinct full names of reps with sales.
SELECT DISTINCT e.first_name || ' ' || e.last_name AS rep
FROM fact_retail f JOIN dim_employee e ON e.employee_key = f.employee_key
WHERE e.first_name IS NOT NULL AND e.last_name IS NOT NULL
ORDER BY rep COLLATE "binary"
