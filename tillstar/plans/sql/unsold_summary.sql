-- Unsold pairs per branch with any, and the overall total.
, u AS (
  SELECT b.branch_id
  FROM dim_product p CROSS JOIN dim_branch b
  WHERE NOT EXISTS (SELECT 1 FROM fact_retail f WHERE f.product_key = p.product_key AND f.branch_key = b.branch_key)
)
SELECT branch_id, count(*) AS unsold_pairs, CAST(sum(count(*)) OVER () AS BIGINT) AS total_pairs
FROM u GROUP BY branch_id ORDER BY branch_id
