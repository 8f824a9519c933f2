-- Rows loaded from landed pages per staging table and extract date.
SELECT 'pos_orders' AS table_name, extract_date, count(*) AS row_count FROM ({flatten_orders}) GROUP BY ALL
UNION ALL SELECT 'order_checks', extract_date, count(*) FROM ({unnest_checks}) GROUP BY ALL
UNION ALL SELECT 'order_check_selections', extract_date, count(*) FROM ({unnest_selections}) GROUP BY ALL
UNION ALL SELECT 'time_entries', extract_date, count(*) FROM ({flatten_time_entries}) GROUP BY ALL
