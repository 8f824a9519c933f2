-- Valid orders with several checks of identical amounts.
SELECT c.order_id, c.amount, c.taxAmount AS tax_amount, c.totalAmount AS total_amount, count(DISTINCT c.check_id) AS checks
FROM ({latest_order_checks}) c
WHERE c.order_id IN (SELECT order_id FROM ({valid_current_orders}))
GROUP BY ALL HAVING count(DISTINCT c.check_id) >= 2
