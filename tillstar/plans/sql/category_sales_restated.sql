-- Category sales as sold and under the current categories, over the history after monthly merges.
, s1 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-02-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s1_c AS (
  SELECT s.*, c.category_name FROM s1 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m1_chg AS (
  SELECT d.product_id FROM dim_product d JOIN s1_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m1 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m1_chg)
      THEN DATE '2026-02-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m1_chg)
      THEN false ELSE is_current END AS is_current
  FROM dim_product
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-02-01', CAST(NULL AS DATE), true
  FROM s1_c s WHERE s.product_id IN (SELECT product_id FROM m1_chg)
),
s2 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-03-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s2_c AS (
  SELECT s.*, c.category_name FROM s2 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m2_chg AS (
  SELECT d.product_id FROM m1 d JOIN s2_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m2 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m2_chg)
      THEN DATE '2026-03-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m2_chg)
      THEN false ELSE is_current END AS is_current
  FROM m1
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM m1) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-03-01', CAST(NULL AS DATE), true
  FROM s2_c s WHERE s.product_id IN (SELECT product_id FROM m2_chg)
),
s3 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-04-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s3_c AS (
  SELECT s.*, c.category_name FROM s3 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m3_chg AS (
  SELECT d.product_id FROM m2 d JOIN s3_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m3 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m3_chg)
      THEN DATE '2026-04-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m3_chg)
      THEN false ELSE is_current END AS is_current
  FROM m2
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM m2) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-04-01', CAST(NULL AS DATE), true
  FROM s3_c s WHERE s.product_id IN (SELECT product_id FROM m3_chg)
),
s4 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-05-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s4_c AS (
  SELECT s.*, c.category_name FROM s4 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m4_chg AS (
  SELECT d.product_id FROM m3 d JOIN s4_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m4 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m4_chg)
      THEN DATE '2026-05-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m4_chg)
      THEN false ELSE is_current END AS is_current
  FROM m3
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM m3) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-05-01', CAST(NULL AS DATE), true
  FROM s4_c s WHERE s.product_id IN (SELECT product_id FROM m4_chg)
),
s5 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-06-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s5_c AS (
  SELECT s.*, c.category_name FROM s5 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m5_chg AS (
  SELECT d.product_id FROM m4 d JOIN s5_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m5 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m5_chg)
      THEN DATE '2026-06-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m5_chg)
      THEN false ELSE is_current END AS is_current
  FROM m4
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM m4) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-06-01', CAST(NULL AS DATE), true
  FROM s5_c s WHERE s.product_id IN (SELECT product_id FROM m5_chg)
),
s6 AS (
  SELECT p.product_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
    CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
    CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
  FROM clean_product p LEFT JOIN (SELECT * FROM product_changes WHERE received_at < TIMESTAMP '2026-07-01 00:00:00'
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1) l ON l.product_id = p.product_id
),
s6_c AS (
  SELECT s.*, c.category_name FROM s6 s LEFT JOIN clean_category c ON c.category_id = s.category_id
),
m6_chg AS (
  SELECT d.product_id FROM m5 d JOIN s6_c s ON s.product_id = d.product_id
  WHERE coalesce(d.is_current, false) AND d.category_id IS DISTINCT FROM s.category_id
),
m6 AS (
  SELECT product_key, product_id, category_id, category_name, name, price, valid_from,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m6_chg)
      THEN DATE '2026-07-01' ELSE valid_to END AS valid_to,
    CASE WHEN coalesce(is_current, false) AND product_id IN (SELECT product_id FROM m6_chg)
      THEN false ELSE is_current END AS is_current
  FROM m5
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM m5) + row_number() OVER (ORDER BY s.product_id),
    s.product_id, s.category_id, s.category_name, s.name, s.price, DATE '2026-07-01', CAST(NULL AS DATE), true
  FROM s6_c s WHERE s.product_id IN (SELECT product_id FROM m6_chg)
),
sale AS (
  SELECT v.category_name AS sold_as, n.category_name AS now, f.quantity, f.line_total
  FROM fact_retail f JOIN m6 v ON v.product_key = f.product_key JOIN m6 n ON n.product_id = v.product_id AND n.is_current
),
view AS (
  SELECT sold_as AS category_name, quantity AS us, line_total AS rs, 0 AS ur, 0 AS rr FROM sale
  UNION ALL SELECT now, 0, 0, quantity, line_total FROM sale
)
SELECT category_name, CAST(sum(us) AS BIGINT) AS units_as_sold, CAST(sum(rs) AS DECIMAL(20, 2)) AS revenue_as_sold,
  CAST(sum(ur) AS BIGINT) AS units_restated, CAST(sum(rr) AS DECIMAL(20, 2)) AS revenue_restated
FROM view GROUP BY category_name
