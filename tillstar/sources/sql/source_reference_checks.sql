-- Raw child rows whose foreign key names no raw parent row.
, refs AS (
  SELECT 'branch' AS table_name, 'region_id' AS column_name, region_id AS missing_id FROM branch
    WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
  UNION ALL SELECT 'product', 'category_id', category_id FROM product
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'employee', 'branch_id', branch_id FROM employee
    WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
  UNION ALL SELECT 'order_headers', 'branch_id', branch_id FROM order_headers
    WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
  UNION ALL SELECT 'order_headers', 'employee_id', employee_id FROM order_headers
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'order_headers', 'customer_id', customer_id FROM order_headers
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
)
SELECT table_name, column_name, missing_id, count(*) AS child_rows FROM refs GROUP BY ALL
