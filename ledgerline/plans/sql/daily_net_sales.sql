-- Dense daily net sales per business over the reporting calendar (helper).
WITH days AS (
  SELECT CAST(d AS DATE) AS business_date
  FROM generate_series(DATE '2024-09-01', greatest(DATE '2024-09-01', DATE '2025-10-31'), INTERVAL 1 DAY) g(d)
),
f AS ({order_facts}),
b AS (SELECT DISTINCT business_id FROM f),
d AS (SELECT business_id, business_date, sum(net_sales) AS ns FROM f GROUP BY ALL)
SELECT b.business_id, days.business_date, coalesce(d.ns, 0) AS daily_net_sales
FROM b CROSS JOIN days LEFT JOIN d ON d.business_id = b.business_id AND d.business_date = days.business_date
