-- Orders served by a rep of another branch.
, o AS (SELECT DISTINCT * FROM order_headers)
SELECT o.order_id, o.branch_id, o.employee_id, e.branch_id AS employee_branch_id
FROM o JOIN employee e ON e.employee_id = o.employee_id
WHERE e.branch_id IS NOT NULL AND e.branch_id <> o.branch_id
