-- Orders and order totals per business, ISO weekday and local opening hour.
SELECT business_id, CAST(isodow(business_date) AS INTEGER) AS weekday, CAST(hour(opened_local) AS INTEGER) AS hour,
       count(*) AS orders, coalesce(sum(order_total), 0) AS order_total, sum(order_total) / count(order_total) AS avg_order_total
FROM ({order_facts}) GROUP BY ALL
