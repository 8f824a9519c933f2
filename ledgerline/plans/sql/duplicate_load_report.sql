-- Repeated loads per staging table.
SELECT 'pos_orders' AS table_name, (SELECT count(*) FROM pos_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_orders)) AS distinct_rows,
       (SELECT count(DISTINCT order_id) FROM pos_orders) AS keys,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM pos_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS versioned_keys
UNION ALL
SELECT 'order_checks' AS table_name, (SELECT count(*) FROM order_checks) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_checks)) AS distinct_rows,
       (SELECT count(DISTINCT check_id) FROM order_checks) AS keys,
       (SELECT count(*) FROM (SELECT check_id FROM (SELECT DISTINCT * FROM order_checks) WHERE check_id IS NOT NULL GROUP BY check_id HAVING count(*) > 1)) AS versioned_keys
UNION ALL
SELECT 'order_check_selections' AS table_name, (SELECT count(*) FROM order_check_selections) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_check_selections)) AS distinct_rows,
       (SELECT count(DISTINCT selection_id) FROM order_check_selections) AS keys,
       (SELECT count(*) FROM (SELECT selection_id FROM (SELECT DISTINCT * FROM order_check_selections) WHERE selection_id IS NOT NULL GROUP BY selection_id HAVING count(*) > 1)) AS versioned_keys
UNION ALL
SELECT 'time_entries' AS table_name, (SELECT count(*) FROM time_entries) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM time_entries)) AS distinct_rows,
       (SELECT count(DISTINCT time_entry_id) FROM time_entries) AS keys,
       (SELECT count(*) FROM (SELECT time_entry_id FROM (SELECT DISTINCT * FROM time_entries) WHERE time_entry_id IS NOT NULL GROUP BY time_entry_id HAVING count(*) > 1)) AS versioned_keys
