-- One raw order header per order id.
SELECT DISTINCT * FROM order_headers
