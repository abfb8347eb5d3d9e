-- Runs of days with one list price, found from the price on every single day.
, horizon AS (SELECT greatest(DATE '2026-01-01', CAST(max(changed_at) AS DATE)) AS last FROM product_changes),
days AS (
  SELECT product_id, price AS listed, CAST(unnest(generate_series(DATE '2026-01-01', (SELECT coalesce(last, DATE '2026-01-01') FROM horizon), INTERVAL 1 DAY)) AS DATE) AS d
  FROM dim_product
),
change AS (
  SELECT * FROM product_changes WHERE price > 0 AND changed_at >= TIMESTAMP '2026-01-01'
  QUALIFY row_number() OVER (PARTITION BY product_id, category_id, name, price, changed_at ORDER BY change_id) = 1
),
last_of_day AS (
  SELECT product_id, CAST(changed_at AS DATE) AS d, arg_max(price, (changed_at, change_id)) AS price FROM change GROUP BY ALL
),
daily AS (
  SELECT x.product_id, x.d, coalesce(last_value(c.price IGNORE NULLS) OVER (PARTITION BY x.product_id ORDER BY x.d), x.listed) AS price
  FROM days x LEFT JOIN last_of_day c ON c.product_id = x.product_id AND c.d = x.d
),
opened AS (SELECT * FROM daily QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY d) IS DISTINCT FROM price)
SELECT product_id, price, d AS valid_from, lead(d) OVER w AS valid_to, lead(d) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY product_id ORDER BY d)
