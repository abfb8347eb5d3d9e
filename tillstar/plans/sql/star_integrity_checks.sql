-- Violation count of each pre-publish check of the star.
SELECT 'fact_date_key_missing' AS check_name,
  (SELECT count(*) FROM fact_retail f WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.date_key = f.date_key)) AS violations
UNION ALL SELECT 'fact_product_key_missing',
  (SELECT count(*) FROM fact_retail f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = f.product_key))
UNION ALL SELECT 'fact_branch_key_missing',
  (SELECT count(*) FROM fact_retail f WHERE NOT EXISTS (SELECT 1 FROM dim_branch b WHERE b.branch_key = f.branch_key))
UNION ALL SELECT 'fact_customer_key_missing',
  (SELECT count(*) FROM fact_retail f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key))
UNION ALL SELECT 'fact_employee_key_missing',
  (SELECT count(*) FROM fact_retail f WHERE f.employee_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_employee e WHERE e.employee_key = f.employee_key))
UNION ALL SELECT 'fact_quantity_not_positive', (SELECT count(*) FROM fact_retail WHERE NOT coalesce(quantity > 0, false))
UNION ALL SELECT 'fact_unit_price_negative', (SELECT count(*) FROM fact_retail WHERE unit_price < 0)
UNION ALL SELECT 'fact_line_total_wrong',
  (SELECT count(*) FROM fact_retail WHERE line_total IS DISTINCT FROM CAST(quantity AS DECIMAL(18, 0)) * unit_price)
UNION ALL SELECT 'fact_rows_vs_kept_lines', (SELECT abs((SELECT count(*) FROM fact_retail) - (SELECT count(*) FROM clean_order_items)))
UNION ALL SELECT 'product_price_not_positive', (SELECT count(*) FROM dim_product WHERE NOT coalesce(price > 0, false))
UNION ALL SELECT 'products_without_one_current_version', (SELECT count(*) FROM (
  SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) FILTER (WHERE coalesce(is_current, false)) <> 1))
UNION ALL SELECT 'repeated_surrogate_keys', (
  (SELECT count(*) FROM (SELECT date_key FROM dim_time GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT employee_key FROM dim_employee GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT branch_key FROM dim_branch GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT product_key FROM dim_product GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT fact_key FROM fact_retail GROUP BY 1 HAVING count(*) > 1)))
