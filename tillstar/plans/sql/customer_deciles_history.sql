-- Spend tiles of the customers so far at the end of each quarter.
, sale AS (
  SELECT c.customer_id, t.year * 4 + t.quarter - 1 AS q, f.line_total
  FROM fact_retail f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_customer c ON c.customer_key = f.customer_key
),
quarters AS (SELECT unnest(generate_series(min(q), max(q))) AS q FROM sale),
total AS (
  SELECT k.q, s.customer_id, CAST(sum(s.line_total) AS DECIMAL(20, 2)) AS total_purchase
  FROM quarters k JOIN sale s ON s.q <= k.q GROUP BY k.q, s.customer_id
),
tile AS (SELECT *, CAST(ntile(10) OVER (PARTITION BY q ORDER BY total_purchase DESC, customer_id) AS INTEGER) AS decile FROM total)
SELECT CAST(t.q // 4 AS SMALLINT) AS year, CAST(t.q % 4 + 1 AS SMALLINT) AS quarter, t.customer_id, t.total_purchase, t.decile,
  b.decile AS previous_decile
FROM tile t LEFT JOIN tile b ON b.customer_id = t.customer_id AND b.q = t.q - 1
