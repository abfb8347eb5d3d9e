-- All-time spend of every customer with a fact row.
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_purchase
FROM fact_retail f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
