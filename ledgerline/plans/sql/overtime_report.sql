-- Monthly overtime hours and cost per business at 1.5 times the wage.
SELECT restaurant_external_id AS business_id, date_trunc('month', businessDate)::DATE AS month,
       coalesce(sum(overtimeHours), 0) AS overtime_hours,
       count(DISTINCT employee_id) FILTER (WHERE overtimeHours > 0) AS employees_with_overtime,
       coalesce(sum(overtimeHours * hourlyWage * 1.5), 0) AS overtime_cost
FROM ({current_labour}) GROUP BY ALL
