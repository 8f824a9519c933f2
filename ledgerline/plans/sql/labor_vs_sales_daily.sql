-- Daily labour hours and wages against net sales per business.
WITH s AS (SELECT business_id, business_date, count(*) AS orders, sum(net_sales) AS net_sales FROM ({order_facts}) GROUP BY ALL),
l AS (
  SELECT restaurant_external_id AS business_id, businessDate AS business_date, sum(regularHours) AS labor_hours,
         sum(regularHours * hourlyWage) AS labor_wages
  FROM ({current_labour}) GROUP BY ALL
),
k AS (SELECT business_id, business_date FROM s UNION SELECT business_id, business_date FROM l)
SELECT k.business_id, k.business_date, coalesce(l.labor_hours, 0) AS labor_hours, coalesce(l.labor_wages, 0) AS labor_wages,
       coalesce(s.net_sales, 0) AS net_sales, coalesce(s.orders, 0) AS orders,
       CASE WHEN coalesce(s.net_sales, 0) <> 0 THEN coalesce(l.labor_wages, 0) / s.net_sales * 100 END AS labor_cost_pct
FROM k LEFT JOIN s ON s.business_id IS NOT DISTINCT FROM k.business_id AND s.business_date IS NOT DISTINCT FROM k.business_date
LEFT JOIN l ON l.business_id IS NOT DISTINCT FROM k.business_id AND l.business_date IS NOT DISTINCT FROM k.business_date
