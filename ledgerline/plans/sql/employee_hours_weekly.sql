-- Weekly shifts, hours and regular wages per employee.
SELECT employee_id, CAST(businessDate - CAST(isodow(businessDate) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS shifts,
       count(DISTINCT restaurant_external_id) AS businesses, coalesce(sum(regularHours), 0) AS regular_hours,
       coalesce(sum(overtimeHours), 0) AS overtime_hours, coalesce(sum(regularHours * hourlyWage), 0) AS regular_wages
FROM ({current_labour}) GROUP BY ALL
