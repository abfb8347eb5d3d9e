-- Stored total of each kept line.
SELECT order_id, product_id, quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(10, 2)) AS line_total
FROM clean_order_items
