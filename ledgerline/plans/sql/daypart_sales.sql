-- Daily orders and sales per business and daypart.
SELECT business_id, business_date,
       CASE WHEN CAST(opened_local AS TIME) BETWEEN TIME '11:00:00' AND TIME '14:00:00' THEN 'lunch'
            WHEN CAST(opened_local AS TIME) BETWEEN TIME '17:00:00' AND TIME '22:00:00' THEN 'dinner'
            ELSE 'other' END AS daypart,
       count(*) AS orders, coalesce(sum(order_total), 0) AS order_total, sum(net_sales) AS net_sales
FROM ({order_facts}) GROUP BY ALL
