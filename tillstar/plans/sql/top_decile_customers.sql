-- Tile 1 of the spend ranking.
, clv AS (
  SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_purchase
  FROM fact_retail f JOIN dim_customer c ON c.customer_key = f.customer_key
  GROUP BY c.customer_id, c.first_name, c.last_name
),
tiles AS (SELECT *, ntile(10) OVER (ORDER BY total_purchase DESC, customer_id) AS decile FROM clv)
SELECT customer_id, first_name, last_name, total_purchase, CAST(decile AS INTEGER) AS decile
FROM tiles WHERE decile = 1
