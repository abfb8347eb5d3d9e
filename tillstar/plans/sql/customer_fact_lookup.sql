-- Every fact row of customer 3.
SELECT f.fact_key, c.customer_id, f.order_id, p.product_id, f.date_key, f.quantity, f.unit_price, f.line_total
FROM fact_retail f
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
WHERE c.customer_id = 3
