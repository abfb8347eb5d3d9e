-- Key values held by two or more raw rows.
SELECT 'regions' AS table_name, 'region_id' AS key_columns, CAST(region_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM regions WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1
UNION ALL SELECT 'category' AS table_name, 'category_id' AS key_columns, CAST(category_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL SELECT 'branch' AS table_name, 'branch_id' AS key_columns, CAST(branch_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM branch WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1
UNION ALL SELECT 'employee' AS table_name, 'employee_id' AS key_columns, CAST(employee_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM employee WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'product' AS table_name, 'product_id' AS key_columns, CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM customer_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items' AS table_name, 'order_id,product_id' AS key_columns, CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL SELECT 'regions' AS table_name, 'name' AS key_columns, CAST(name AS VARCHAR) AS key_value, count(*) AS occurrences FROM regions WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'category' AS table_name, 'category_name' AS key_columns, CAST(category_name AS VARCHAR) AS key_value, count(*) AS occurrences FROM category WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL SELECT 'product' AS table_name, 'name' AS key_columns, CAST(name AS VARCHAR) AS key_value, count(*) AS occurrences FROM product WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'customer_accounts' AS table_name, 'email' AS key_columns, CAST(email AS VARCHAR) AS key_value, count(*) AS occurrences FROM customer_accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'employee' AS table_name, 'email' AS key_columns, CAST(email AS VARCHAR) AS key_value, count(*) AS occurrences FROM employee WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
