-- Suspicious live time entries, one row per entry and reason.
WITH e AS (SELECT *, epoch(outDate - inDate) / 3600.0 AS elapsed_hours FROM ({current_labour})),
r AS (
  SELECT time_entry_id, 'over_12h' AS reason, employee_id, restaurant_external_id, elapsed_hours FROM e WHERE elapsed_hours > 12
  UNION ALL SELECT time_entry_id, 'under_1h', employee_id, restaurant_external_id, elapsed_hours FROM e WHERE elapsed_hours >= 0 AND elapsed_hours < 1
  UNION ALL SELECT time_entry_id, 'out_before_in', employee_id, restaurant_external_id, elapsed_hours FROM e WHERE elapsed_hours < 0
  UNION ALL SELECT time_entry_id, 'missing_hours', employee_id, restaurant_external_id, elapsed_hours FROM e WHERE regularHours IS NULL
  UNION ALL SELECT time_entry_id, 'missing_wage', employee_id, restaurant_external_id, elapsed_hours FROM e WHERE hourlyWage IS NULL
)
SELECT time_entry_id, reason, employee_id, restaurant_external_id AS business_id, elapsed_hours FROM r
