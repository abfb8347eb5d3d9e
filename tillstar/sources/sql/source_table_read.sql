-- Three columns of the raw order headers, every row.
SELECT order_id, customer_id, order_timestamp FROM order_headers
