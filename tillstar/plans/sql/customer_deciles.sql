-- Spend tile of every buying customer; ties go to the lower id.
, clv AS (
  SELECT c.customer_id, CAST(sum(f.line_total) AS DECIMAL(20, 2)) AS total_purchase
  FROM fact_retail f JOIN dim_customer c ON c.customer_key = f.customer_key
  GROUP BY c.customer_id
)
SELECT customer_id, total_purchase,
  CAST(ntile(10) OVER (ORDER BY total_purchase DESC, customer_id) AS INTEGER) AS decile
FROM clv
