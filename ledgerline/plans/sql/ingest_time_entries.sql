-- Rows written to staging time_entries by a load of all landed time-entry pages.
SELECT 'time_entries' AS table_name, (SELECT count(*) FROM ({flatten_time_entries})) AS rows_written
