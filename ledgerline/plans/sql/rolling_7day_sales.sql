-- Dense daily net sales with a trailing seven-day total.
SELECT business_id, business_date, daily_net_sales,
       sum(daily_net_sales) OVER (PARTITION BY business_id ORDER BY business_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_net_sales
FROM ({daily_net_sales})
