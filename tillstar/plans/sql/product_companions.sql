-- The five products most bought together with each product, by overlap of their orders.
, basket AS (
  SELECT DISTINCT f.order_id, p.product_id FROM fact_retail f JOIN dim_product p ON p.product_key = f.product_key
),
sold AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
),
scored AS (
  SELECT p.*, p.orders_together / (s.n + c.n - p.orders_together) AS overlap
  FROM pair p JOIN sold s ON s.product_id = p.product_id JOIN sold c ON c.product_id = p.companion_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, companion_id) AS INTEGER) AS rank,
  companion_id, orders_together, overlap
FROM scored
QUALIFY rank <= 5
