-- Live time entries without a clock-out and how long they have been open at 2025-11-01 00:00:00.
SELECT time_entry_id, employee_id, restaurant_external_id AS business_id, inDate - INTERVAL 7 HOUR AS clock_in,
       epoch(TIMESTAMP '2025-11-01 00:00:00' - (inDate - INTERVAL 7 HOUR)) / 3600.0 AS hours_open
FROM ({current_labour}) WHERE outDate IS NULL AND inDate IS NOT NULL
