-- Orders and share of orders per business and party size.
SELECT business_id, guests, orders, orders / sum(orders) OVER (PARTITION BY business_id) AS order_share, avg_net_sales
FROM (SELECT business_id, guests, count(*) AS orders, avg(net_sales) AS avg_net_sales FROM ({order_facts}) GROUP BY ALL)
