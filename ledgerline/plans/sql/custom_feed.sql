-- Rows of the two tables the employee wage transform writes.
SELECT 'employee_wage_override' AS table_name,
       (SELECT count(*) FROM (SELECT unnest(json_extract(doc, '$.wageOverrides[*]')) FROM ({landed_documents})
         WHERE feed = 'employees' AND json_type(doc, '$.wageOverrides') = 'ARRAY')) AS rows_written
UNION ALL
SELECT 'employee_contact', (SELECT count(*) FROM ({landed_documents}) WHERE feed = 'employees')
