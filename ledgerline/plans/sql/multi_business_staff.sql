-- Employees who worked at more than one business.
SELECT employee_id, count(DISTINCT restaurant_external_id) AS businesses, count(*) AS entries, coalesce(sum(regularHours), 0) AS hours
FROM ({current_labour}) WHERE employee_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT restaurant_external_id) >= 2
