-- Monthly orders, net sales and order share per business and source.
SELECT business_id, month, source, orders, net_sales, orders / sum(orders) OVER (PARTITION BY business_id, month) AS order_share
FROM (SELECT business_id, date_trunc('month', business_date)::DATE AS month, source, count(*) AS orders, sum(net_sales) AS net_sales
      FROM ({order_facts}) GROUP BY ALL)
