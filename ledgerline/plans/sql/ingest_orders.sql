-- Rows written to the three order staging tables by a load of all landed order pages.
SELECT 'pos_orders' AS table_name, (SELECT count(*) FROM ({flatten_orders})) AS rows_written
UNION ALL SELECT 'order_checks', (SELECT count(*) FROM ({unnest_checks}))
UNION ALL SELECT 'order_check_selections', (SELECT count(*) FROM ({unnest_selections}))
