-- Rows written to the employee and employee-to-job tables.
SELECT 'employee' AS table_name, (SELECT count(*) FROM ({flatten_employees})) AS rows_written
UNION ALL SELECT 'employee_job_ref', (SELECT count(*) FROM ({employee_job_bridge}))
