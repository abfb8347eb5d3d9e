-- First delivery of each change of the product feed.
SELECT * FROM product_changes
QUALIFY row_number() OVER (PARTITION BY product_id, category_id, name, price, changed_at ORDER BY change_id) = 1
