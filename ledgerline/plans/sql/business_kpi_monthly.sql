-- Monthly orders, sales, guests and labour per business.
WITH s AS (
  SELECT business_id, date_trunc('month', business_date)::DATE AS month, count(*) AS orders, sum(net_sales) AS net_sales,
         coalesce(sum(guests), 0) AS guests
  FROM ({order_facts}) GROUP BY ALL
),
l AS (
  SELECT restaurant_external_id AS business_id, date_trunc('month', businessDate)::DATE AS month,
         sum(regularHours) AS labor_hours, sum(regularHours * hourlyWage) AS labor_wages
  FROM ({current_labour}) GROUP BY ALL
),
k AS (SELECT business_id, month FROM s UNION SELECT business_id, month FROM l)
SELECT k.business_id, k.month, coalesce(s.orders, 0) AS orders, coalesce(s.net_sales, 0) AS net_sales,
       CASE WHEN coalesce(s.orders, 0) > 0 THEN s.net_sales / s.orders END AS avg_net_per_order,
       coalesce(s.guests, 0) AS guests, coalesce(l.labor_hours, 0) AS labor_hours, coalesce(l.labor_wages, 0) AS labor_wages,
       CASE WHEN coalesce(s.net_sales, 0) <> 0 THEN coalesce(l.labor_wages, 0) / s.net_sales * 100 END AS labor_cost_pct
FROM k LEFT JOIN s ON s.business_id IS NOT DISTINCT FROM k.business_id AND s.month IS NOT DISTINCT FROM k.month
LEFT JOIN l ON l.business_id IS NOT DISTINCT FROM k.business_id AND l.month IS NOT DISTINCT FROM k.month
