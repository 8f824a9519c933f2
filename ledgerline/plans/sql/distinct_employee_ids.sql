-- Employees appearing in staged time entries.
SELECT DISTINCT employee_id FROM time_entries WHERE employee_id IS NOT NULL AND employee_id <> ''
