-- Clean source of the raw extracts, as common table expressions (without the
-- leading WITH). Raw tables are visible under their own names. For each table:
-- src_<t> holds the distinct rows, chk_<t> the rule flags, st_<t> the status
-- (kept, dropped, quarantined) and clean_<t> the kept rows.
src_regions AS (SELECT DISTINCT * FROM regions),
chk_regions AS (
  SELECT *,
    (region_id IS NULL OR name IS NULL) AS b_not_null,
    coalesce(length(name) > 100, false) AS b_max_length,
    false AS b_not_positive, false AS b_missing_parent, false AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_regions
),
oth_regions AS (
  SELECT *, (b_not_null OR b_max_length) AS other FROM chk_regions
),
st_regions AS (
  SELECT *,
    coalesce(NOT other AND region_id > min(CASE WHEN NOT other THEN region_id END) OVER (PARTITION BY name), false)
      AS b_repeated_unique_value
  FROM oth_regions
),
fin_regions AS (
  SELECT *, CASE WHEN other OR b_repeated_unique_value THEN 'quarantined' ELSE 'kept' END AS status FROM st_regions
),
clean_regions AS (SELECT region_id, name FROM fin_regions WHERE status = 'kept'),

src_category AS (SELECT DISTINCT * FROM category),
chk_category AS (
  SELECT *,
    (category_id IS NULL OR category_name IS NULL) AS b_not_null,
    coalesce(length(category_name) > 100, false) AS b_max_length,
    false AS b_not_positive, false AS b_missing_parent, false AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_category
),
oth_category AS (SELECT *, (b_not_null OR b_max_length) AS other FROM chk_category),
st_category AS (
  SELECT *,
    coalesce(NOT other AND category_id > min(CASE WHEN NOT other THEN category_id END) OVER (PARTITION BY category_name), false)
      AS b_repeated_unique_value
  FROM oth_category
),
fin_category AS (
  SELECT *, CASE WHEN other OR b_repeated_unique_value THEN 'quarantined' ELSE 'kept' END AS status FROM st_category
),
clean_category AS (SELECT category_id, category_name FROM fin_category WHERE status = 'kept'),

src_customer_accounts AS (SELECT DISTINCT * FROM customer_accounts),
chk_customer_accounts AS (
  SELECT *,
    (customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR phone IS NULL OR email IS NULL) AS b_not_null,
    coalesce(length(first_name) > 255, false) OR coalesce(length(last_name) > 255, false)
      OR coalesce(length(phone) > 30, false) OR coalesce(length(email) > 100, false)
      OR coalesce(length(address) > 255, false) AS b_max_length,
    false AS b_not_positive, false AS b_missing_parent, false AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_customer_accounts
),
oth_customer_accounts AS (SELECT *, (b_not_null OR b_max_length) AS other FROM chk_customer_accounts),
st_customer_accounts AS (
  SELECT *,
    coalesce(NOT other AND customer_id > min(CASE WHEN NOT other THEN customer_id END) OVER (PARTITION BY email), false)
      AS b_repeated_unique_value
  FROM oth_customer_accounts
),
fin_customer_accounts AS (
  SELECT *, CASE WHEN other OR b_repeated_unique_value THEN 'quarantined' ELSE 'kept' END AS status
  FROM st_customer_accounts
),
clean_customer_accounts AS (
  SELECT customer_id, first_name, last_name, phone, email, address FROM fin_customer_accounts WHERE status = 'kept'
),

src_branch AS (SELECT DISTINCT * FROM branch),
chk_branch AS (
  SELECT b.*,
    (branch_id IS NULL OR city IS NULL OR region_id IS NULL) AS b_not_null,
    coalesce(length(city) > 100, false) AS b_max_length,
    false AS b_not_positive,
    (region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.region_id = b.region_id)) AS b_missing_parent,
    (region_id IS NOT NULL AND EXISTS (SELECT 1 FROM regions p WHERE p.region_id = b.region_id)
      AND NOT EXISTS (SELECT 1 FROM clean_regions p WHERE p.region_id = b.region_id)) AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_branch b
),
fin_branch AS (
  SELECT *, false AS b_repeated_unique_value,
    CASE WHEN b_not_null OR b_max_length OR b_missing_parent OR b_quarantined_parent THEN 'quarantined' ELSE 'kept' END
      AS status
  FROM chk_branch
),
clean_branch AS (SELECT branch_id, city, region_id FROM fin_branch WHERE status = 'kept'),

src_product AS (SELECT DISTINCT * FROM product),
chk_product AS (
  SELECT x.*,
    (product_id IS NULL OR category_id IS NULL OR name IS NULL OR price IS NULL) AS b_not_null,
    coalesce(length(name) > 255, false) AS b_max_length,
    coalesce(price <= 0, false) AS b_not_positive,
    (category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category p WHERE p.category_id = x.category_id))
      AS b_missing_parent,
    (category_id IS NOT NULL AND EXISTS (SELECT 1 FROM category p WHERE p.category_id = x.category_id)
      AND NOT EXISTS (SELECT 1 FROM clean_category p WHERE p.category_id = x.category_id)) AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_product x
),
oth_product AS (
  SELECT *, (b_not_null OR b_max_length OR b_not_positive OR b_missing_parent OR b_quarantined_parent) AS other
  FROM chk_product
),
st_product AS (
  SELECT *,
    coalesce(NOT other AND product_id > min(CASE WHEN NOT other THEN product_id END) OVER (PARTITION BY name), false)
      AS b_repeated_unique_value
  FROM oth_product
),
fin_product AS (
  SELECT *, CASE WHEN other OR b_repeated_unique_value THEN 'quarantined' ELSE 'kept' END AS status FROM st_product
),
clean_product AS (SELECT product_id, category_id, name, price FROM fin_product WHERE status = 'kept'),

src_employee AS (SELECT DISTINCT * FROM employee),
chk_employee AS (
  SELECT e.*,
    (employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL) AS b_not_null,
    coalesce(length(first_name) > 255, false) OR coalesce(length(last_name) > 255, false)
      OR coalesce(length(email) > 100, false) AS b_max_length,
    false AS b_not_positive,
    (branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch p WHERE p.branch_id = e.branch_id)) AS b_missing_parent,
    (branch_id IS NOT NULL AND EXISTS (SELECT 1 FROM branch p WHERE p.branch_id = e.branch_id)
      AND NOT EXISTS (SELECT 1 FROM clean_branch p WHERE p.branch_id = e.branch_id)) AS b_quarantined_parent,
    false AS b_no_timestamp, false AS b_total_overflow
  FROM src_employee e
),
oth_employee AS (
  SELECT *, (b_not_null OR b_max_length OR b_missing_parent OR b_quarantined_parent) AS other FROM chk_employee
),
st_employee AS (
  SELECT *,
    coalesce(NOT other AND employee_id > min(CASE WHEN NOT other THEN employee_id END) OVER (PARTITION BY email), false)
      AS b_repeated_unique_value
  FROM oth_employee
),
fin_employee AS (
  SELECT *, CASE WHEN other OR b_repeated_unique_value THEN 'quarantined' ELSE 'kept' END AS status FROM st_employee
),
clean_employee AS (
  SELECT employee_id, first_name, last_name, email, branch_id FROM fin_employee WHERE status = 'kept'
),

src_order_headers AS (SELECT DISTINCT * FROM order_headers),
chk_order_headers AS (
  SELECT o.*,
    (order_id IS NULL OR customer_id IS NULL OR branch_id IS NULL OR ingested_at IS NULL) AS b_not_null,
    false AS b_max_length,
    false AS b_not_positive,
    (branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch p WHERE p.branch_id = o.branch_id))
      OR (employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = o.employee_id))
      OR (customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_accounts p WHERE p.customer_id = o.customer_id))
      AS b_missing_parent,
    (branch_id IS NOT NULL AND EXISTS (SELECT 1 FROM branch p WHERE p.branch_id = o.branch_id)
       AND NOT EXISTS (SELECT 1 FROM clean_branch p WHERE p.branch_id = o.branch_id))
      OR (employee_id IS NOT NULL AND EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = o.employee_id)
       AND NOT EXISTS (SELECT 1 FROM clean_employee p WHERE p.employee_id = o.employee_id))
      OR (customer_id IS NOT NULL AND EXISTS (SELECT 1 FROM customer_accounts p WHERE p.customer_id = o.customer_id)
       AND NOT EXISTS (SELECT 1 FROM clean_customer_accounts p WHERE p.customer_id = o.customer_id))
      AS b_quarantined_parent,
    (order_timestamp IS NULL) AS b_no_timestamp,
    false AS b_total_overflow
  FROM src_order_headers o
),
fin_order_headers AS (
  SELECT *, false AS b_repeated_unique_value,
    CASE WHEN b_not_null OR b_missing_parent OR b_quarantined_parent OR b_no_timestamp THEN 'quarantined' ELSE 'kept' END
      AS status
  FROM chk_order_headers
),
clean_order_headers AS (
  SELECT order_id, customer_id, order_timestamp, branch_id, employee_id, ingested_at
  FROM fin_order_headers WHERE status = 'kept'
),

src_order_items AS (SELECT DISTINCT * FROM order_items),
chk_order_items AS (
  SELECT i.*,
    (order_id IS NULL OR line_no IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL) AS b_not_null,
    false AS b_max_length,
    coalesce(quantity <= 0, false) OR coalesce(unit_price <= 0, false) AS b_not_positive,
    (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = i.order_id))
      OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = i.product_id))
      AS b_missing_parent,
    (order_id IS NOT NULL AND EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = i.order_id)
       AND NOT EXISTS (SELECT 1 FROM clean_order_headers p WHERE p.order_id = i.order_id))
      OR (product_id IS NOT NULL AND EXISTS (SELECT 1 FROM product p WHERE p.product_id = i.product_id)
       AND NOT EXISTS (SELECT 1 FROM clean_product p WHERE p.product_id = i.product_id))
      AS b_quarantined_parent,
    false AS b_no_timestamp,
    coalesce(CAST(quantity AS DECIMAL(18, 0)) * unit_price > 99999999.99, false) AS b_total_overflow
  FROM src_order_items i
),
rank_order_items AS (
  SELECT *,
    (b_not_null OR b_not_positive OR b_missing_parent OR b_quarantined_parent OR b_total_overflow) AS other
  FROM chk_order_items
),
fin_order_items AS (
  SELECT *, false AS b_repeated_unique_value,
    CASE
      WHEN other THEN 'quarantined'
      WHEN row_number() OVER (PARTITION BY order_id, product_id, other ORDER BY line_no) = 1 THEN 'kept'
      ELSE 'dropped'
    END AS status
  FROM rank_order_items
),
clean_order_items AS (
  SELECT order_id, line_no, product_id, quantity, unit_price FROM fin_order_items WHERE status = 'kept'
)
