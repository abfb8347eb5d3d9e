-- Every order with its customer, branch, rep and lines.
SELECT f.order_id, t.full_date AS order_date, c.customer_id, c.first_name || ' ' || c.last_name AS customer,
  b.branch_id, b.city, b.region_name, e.employee_id, e.first_name || ' ' || e.last_name AS rep,
  CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total,
  list({'product_id': p.product_id, 'name': p.name, 'category_name': p.category_name, 'quantity': f.quantity,
    'unit_price': f.unit_price, 'line_total': f.line_total} ORDER BY p.product_id) AS lines
FROM fact_retail f JOIN dim_time t USING (date_key) JOIN dim_customer c USING (customer_key) JOIN dim_branch b USING (branch_key)
  JOIN dim_product p USING (product_key) LEFT JOIN dim_employee e USING (employee_key)
GROUP BY ALL
