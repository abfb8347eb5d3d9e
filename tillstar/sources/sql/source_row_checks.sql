-- Raw rows breaking each not-null, length and positivity rule.
SELECT 'regions' AS table_name, 'region_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE region_id IS NULL) AS violations FROM regions
UNION ALL SELECT 'regions' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM regions
UNION ALL SELECT 'regions', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 100) FROM regions
UNION ALL SELECT 'category' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM category
UNION ALL SELECT 'category' AS table_name, 'category_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_name IS NULL) AS violations FROM category
UNION ALL SELECT 'category', 'category_name', 'max_length', count(*) FILTER (WHERE length(category_name) > 100) FROM category
UNION ALL SELECT 'branch' AS table_name, 'branch_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE branch_id IS NULL) AS violations FROM branch
UNION ALL SELECT 'branch' AS table_name, 'city' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE city IS NULL) AS violations FROM branch
UNION ALL SELECT 'branch' AS table_name, 'region_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE region_id IS NULL) AS violations FROM branch
UNION ALL SELECT 'branch', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 100) FROM branch
UNION ALL SELECT 'employee' AS table_name, 'employee_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employee_id IS NULL) AS violations FROM employee
UNION ALL SELECT 'employee' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM employee
UNION ALL SELECT 'employee' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM employee
UNION ALL SELECT 'employee' AS table_name, 'email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM employee
UNION ALL SELECT 'employee', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 255) FROM employee
UNION ALL SELECT 'employee', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 255) FROM employee
UNION ALL SELECT 'employee', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 100) FROM employee
UNION ALL SELECT 'product' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM product
UNION ALL SELECT 'product' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM product
UNION ALL SELECT 'product' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM product
UNION ALL SELECT 'product' AS table_name, 'price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM product
UNION ALL SELECT 'product', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 255) FROM product
UNION ALL SELECT 'product', 'price', 'positive', count(*) FILTER (WHERE price <= 0) FROM product
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'phone' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE phone IS NULL) AS violations FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 255) FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 255) FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'phone', 'max_length', count(*) FILTER (WHERE length(phone) > 30) FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 100) FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'address', 'max_length', count(*) FILTER (WHERE length(address) > 255) FROM customer_accounts
UNION ALL SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'branch_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE branch_id IS NULL) AS violations FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'ingested_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ingested_at IS NULL) AS violations FROM order_headers
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'line_no' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_no IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items', 'quantity', 'positive', count(*) FILTER (WHERE quantity <= 0) FROM order_items
UNION ALL SELECT 'order_items', 'unit_price', 'positive', count(*) FILTER (WHERE unit_price <= 0) FROM order_items
