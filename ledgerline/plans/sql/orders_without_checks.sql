-- Valid current orders without any check row.
SELECT order_id, restaurant_external_id AS business_id, opened_local, source FROM ({valid_current_orders}) o
WHERE NOT EXISTS (SELECT 1 FROM order_checks c WHERE c.order_id = o.order_id)
