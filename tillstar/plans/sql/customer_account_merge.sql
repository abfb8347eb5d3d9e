-- Purchases of merged customer accounts, and the part under accounts that intake quarantines.
, account AS (
  SELECT customer_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS k FROM oth_customer_accounts WHERE NOT other
),
merged AS (
  SELECT a.customer_id, coalesce(g.survivor, a.customer_id) AS survivor, coalesce(g.n, 1) AS accounts
  FROM account a LEFT JOIN (SELECT k, min(customer_id) AS survivor, count(DISTINCT customer_id) AS n FROM account GROUP BY k) g ON g.k = a.k
),
placed AS (
  SELECT DISTINCT o.order_id, m.survivor, m.accounts, o.customer_id NOT IN (SELECT customer_id FROM clean_customer_accounts) AS lost
  FROM src_order_headers o JOIN merged m ON m.customer_id = o.customer_id
  WHERE o.branch_id IN (SELECT branch_id FROM clean_branch) AND o.order_timestamp IS NOT NULL AND o.ingested_at IS NOT NULL
    AND (o.employee_id IS NULL OR o.employee_id IN (SELECT employee_id FROM clean_employee))
),
line AS (
  SELECT i.order_id, i.quantity * i.unit_price AS total FROM chk_order_items i
  WHERE NOT (b_not_null OR b_not_positive OR b_total_overflow) AND product_id IN (SELECT product_id FROM clean_product)
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_no) = 1
)
SELECT survivor AS customer_id, any_value(accounts) AS accounts, CAST(sum(total) AS DECIMAL(20, 2)) AS total_purchase,
  CAST(sum(CASE WHEN lost THEN total ELSE 0 END) AS DECIMAL(20, 2)) AS recovered_purchase
FROM line JOIN placed USING (order_id)
GROUP BY survivor
