-- Quarantined rows per table and broken rule.
, q AS (
  SELECT 'regions' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_regions WHERE status = 'quarantined'
  UNION ALL SELECT 'category' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_category WHERE status = 'quarantined'
  UNION ALL SELECT 'branch' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_branch WHERE status = 'quarantined'
  UNION ALL SELECT 'employee' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_employee WHERE status = 'quarantined'
  UNION ALL SELECT 'product' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_product WHERE status = 'quarantined'
  UNION ALL SELECT 'customer_accounts' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_customer_accounts WHERE status = 'quarantined'
  UNION ALL SELECT 'order_headers' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_order_headers WHERE status = 'quarantined'
  UNION ALL SELECT 'order_items' AS table_name, b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow FROM fin_order_items WHERE status = 'quarantined'
),
u AS (UNPIVOT q ON b_not_null, b_max_length, b_not_positive, b_missing_parent, b_quarantined_parent, b_repeated_unique_value, b_no_timestamp, b_total_overflow INTO NAME rule VALUE hit)
SELECT table_name, substr(rule, 3) AS rule, count(*) AS rows
FROM u WHERE hit GROUP BY table_name, rule
