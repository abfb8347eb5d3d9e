-- Unsold product versions of branch 1.
SELECT p.product_key, p.product_id, p.name AS product_name, b.branch_key, b.branch_id, b.region_name
FROM dim_product p CROSS JOIN dim_branch b
WHERE b.branch_id = 1
  AND NOT EXISTS (SELECT 1 FROM fact_retail f WHERE f.product_key = p.product_key AND f.branch_key = b.branch_key)
