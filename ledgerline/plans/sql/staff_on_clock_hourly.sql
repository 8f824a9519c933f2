-- Staff on the clock and staff-hours per business and local hour slot.
WITH e AS (
  SELECT restaurant_external_id AS business_id, employee_id, inDate - INTERVAL 7 HOUR AS cin, outDate - INTERVAL 7 HOUR AS cout
  FROM ({current_labour}) WHERE inDate IS NOT NULL AND outDate IS NOT NULL AND outDate > inDate
),
s AS (
  SELECT e.*, unnest(generate_series(date_trunc('hour', cin), date_trunc('hour', cout - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS slot
  FROM e
)
SELECT business_id, CAST(slot AS DATE) AS slot_date, CAST(hour(slot) AS INTEGER) AS hour, count(DISTINCT employee_id) AS staff,
       sum(epoch(least(cout, slot + INTERVAL 1 HOUR) - greatest(cin, slot)) / 3600.0) AS staff_hours
FROM s GROUP BY ALL
