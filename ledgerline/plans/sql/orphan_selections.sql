-- Current line items whose order key is NULL or never staged.
SELECT selection_id, order_id, check_id, price, itemId AS item_id FROM ({latest_order_check_selections}) s
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM pos_orders WHERE order_id IS NOT NULL)
