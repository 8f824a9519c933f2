-- Stored and distinct rows per staging table.
SELECT 'pos_orders' AS table_name, (SELECT count(*) FROM pos_orders) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_orders)) AS rows_after
UNION ALL SELECT 'order_checks', (SELECT count(*) FROM order_checks), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_checks))
UNION ALL SELECT 'order_check_selections', (SELECT count(*) FROM order_check_selections), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_check_selections))
UNION ALL SELECT 'time_entries', (SELECT count(*) FROM time_entries), (SELECT count(*) FROM (SELECT DISTINCT * FROM time_entries))
