-- The fact rows built from the whole line stream.
SELECT fact_key, order_id, p.product_id, date_key, f.product_key, branch_key, customer_key, employee_key,
  quantity, unit_price, line_total
FROM fact_retail f JOIN dim_product p ON p.product_key = f.product_key
