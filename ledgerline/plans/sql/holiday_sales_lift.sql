-- Average daily net sales on holidays versus other calendar days, per business.
WITH d AS ({daily_net_sales}),
h AS (SELECT DISTINCT holiday_date FROM holidays),
x AS (SELECT d.*, h.holiday_date IS NOT NULL AS is_h FROM d LEFT JOIN h ON h.holiday_date = d.business_date),
p AS (
  SELECT business_id, count(*) FILTER (WHERE is_h) AS holiday_days,
         avg(daily_net_sales::DOUBLE) FILTER (WHERE is_h) AS holiday_avg,
         avg(daily_net_sales::DOUBLE) FILTER (WHERE NOT is_h) AS other_avg
  FROM x GROUP BY ALL
)
SELECT *, CASE WHEN other_avg <> 0 THEN (holiday_avg / other_avg - 1) * 100 END AS lift_pct FROM p
