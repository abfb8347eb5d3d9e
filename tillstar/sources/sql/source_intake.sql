-- Rows read, distinct, quarantined, dropped and kept per raw table.
SELECT 'regions' AS table_name, (SELECT count(*) FROM regions) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_regions
UNION ALL
SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_category
UNION ALL
SELECT 'branch' AS table_name, (SELECT count(*) FROM branch) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_branch
UNION ALL
SELECT 'employee' AS table_name, (SELECT count(*) FROM employee) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_employee
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_product
UNION ALL
SELECT 'customer_accounts' AS table_name, (SELECT count(*) FROM customer_accounts) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_customer_accounts
UNION ALL
SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_order_headers
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read, count(*) AS rows_distinct,
  count(*) FILTER (WHERE status = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE status = 'dropped') AS rows_dropped,
  count(*) FILTER (WHERE status = 'kept') AS rows_kept
FROM fin_order_items
