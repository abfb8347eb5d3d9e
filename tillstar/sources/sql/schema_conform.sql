-- Raw order headers in the source orders schema.
SELECT order_id, customer_id, order_timestamp, branch_id, employee_id FROM order_headers
