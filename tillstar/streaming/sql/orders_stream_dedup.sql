-- One order header per order id after the whole stream.
SELECT DISTINCT * FROM order_headers
