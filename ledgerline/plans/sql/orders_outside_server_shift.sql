-- Valid orders whose server was not clocked in at that business when the order opened.
SELECT f.order_id, f.business_id, f.server_id, f.opened_local
FROM ({order_facts}) f
WHERE f.server_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({current_labour}) t
  WHERE t.employee_id = f.server_id AND t.restaurant_external_id = f.business_id
    AND t.inDate - INTERVAL 7 HOUR <= f.opened_local
    AND (t.outDate IS NULL OR f.opened_local <= t.outDate - INTERVAL 7 HOUR)
)
