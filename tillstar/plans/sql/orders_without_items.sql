-- Kept orders without a kept line.
SELECT o.order_id, o.customer_id, o.order_timestamp, o.branch_id
FROM clean_order_headers o
WHERE NOT EXISTS (SELECT 1 FROM clean_order_items i WHERE i.order_id = o.order_id)
