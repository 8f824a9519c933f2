-- Stored rows and current keys per staging table.
SELECT 'pos_orders' AS table_name, (SELECT count(*) FROM pos_orders) AS rows_before, (SELECT count(*) FROM ({latest_pos_orders})) AS keys
UNION ALL SELECT 'order_checks', (SELECT count(*) FROM order_checks), (SELECT count(*) FROM ({latest_order_checks}))
UNION ALL SELECT 'order_check_selections', (SELECT count(*) FROM order_check_selections), (SELECT count(*) FROM ({latest_order_check_selections}))
UNION ALL SELECT 'time_entries', (SELECT count(*) FROM time_entries), (SELECT count(*) FROM ({latest_time_entries}))
