-- The star schema loaded from the clean source (load date 2026-01-01), as
-- common table expressions following those of clean_source.sql.
dim_time AS (
  SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(d AS DATE) AS full_date,
    CAST(weekofyear(d) AS SMALLINT) AS week,
    CAST(month(d) AS SMALLINT) AS month,
    CAST(year(d) AS SMALLINT) AS year,
    CAST(quarter(d) AS SMALLINT) AS quarter
  FROM (
    SELECT unnest(generate_series(
      min(CAST(order_timestamp AS DATE)), max(CAST(order_timestamp AS DATE)), INTERVAL 1 DAY)) AS d
    FROM clean_order_headers
  ) days
  WHERE d IS NOT NULL
),
dim_employee AS (
  SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id, first_name, last_name, email
  FROM clean_employee
),
dim_branch AS (
  SELECT row_number() OVER (ORDER BY b.branch_id) AS branch_key, b.branch_id, b.city, b.region_id, r.name AS region_name
  FROM clean_branch b JOIN clean_regions r ON r.region_id = b.region_id
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id, first_name, last_name, phone, email, address
  FROM clean_customer_accounts
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key,
    p.product_id, p.category_id, c.category_name, p.name, p.price,
    DATE '2026-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
  FROM clean_product p JOIN clean_category c ON c.category_id = p.category_id
),
fact_retail AS (
  SELECT
    row_number() OVER (ORDER BY i.order_id, i.product_id) AS fact_key,
    CAST(strftime(o.order_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
    p.product_key, b.branch_key, c.customer_key, e.employee_key,
    i.order_id, i.quantity, i.unit_price,
    CAST(i.quantity * i.unit_price AS DECIMAL(10, 2)) AS line_total
  FROM clean_order_items i
  JOIN clean_order_headers o ON o.order_id = i.order_id
  JOIN dim_product p ON p.product_id = i.product_id AND p.is_current
  JOIN dim_branch b ON b.branch_id = o.branch_id
  JOIN dim_customer c ON c.customer_id = o.customer_id
  LEFT JOIN dim_employee e ON e.employee_id = o.employee_id
)
