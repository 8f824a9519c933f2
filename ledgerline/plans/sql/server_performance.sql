-- Orders, guests and sales per server and business.
SELECT business_id, server_id, count(*) AS orders, coalesce(sum(guests), 0) AS guests,
       coalesce(sum(order_total), 0) AS order_total, sum(net_sales) AS net_sales,
       sum(order_total) / count(order_total) AS avg_order_total,
       CASE WHEN coalesce(sum(guests), 0) <> 0 THEN sum(net_sales) / sum(guests) END AS sales_per_guest
FROM ({order_facts}) WHERE server_id IS NOT NULL GROUP BY ALL
