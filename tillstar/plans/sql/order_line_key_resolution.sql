-- Surrogate keys of each kept line.
SELECT i.order_id, i.product_id, p.product_key, b.branch_key, c.customer_key, e.employee_key
FROM clean_order_items i
JOIN clean_order_headers o ON o.order_id = i.order_id
JOIN dim_product p ON p.product_id = i.product_id AND p.is_current
JOIN dim_branch b ON b.branch_id = o.branch_id
JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_employee e ON e.employee_id = o.employee_id
