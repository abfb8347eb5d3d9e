-- Raw products with their latest known state from the feed.
, l AS (SELECT * FROM product_changes 
     QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT p.product_id,
  CASE WHEN l.product_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
  CASE WHEN l.product_id IS NOT NULL THEN l.name ELSE p.name END AS name,
  CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE p.price END AS price
FROM product p LEFT JOIN l ON l.product_id = p.product_id
