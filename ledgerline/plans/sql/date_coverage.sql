-- Rows and creation-time range per staging table.
SELECT 'pos_orders' AS table_name, count(*) AS rows, min(createdDate) AS min_created, max(createdDate) AS max_created FROM pos_orders
UNION ALL
SELECT 'order_checks' AS table_name, count(*) AS rows, min(createdDate) AS min_created, max(createdDate) AS max_created FROM order_checks
UNION ALL
SELECT 'order_check_selections' AS table_name, count(*) AS rows, min(createdDate) AS min_created, max(createdDate) AS max_created FROM order_check_selections
UNION ALL
SELECT 'time_entries' AS table_name, count(*) AS rows, min(createdDate) AS min_created, max(createdDate) AS max_created FROM time_entries
