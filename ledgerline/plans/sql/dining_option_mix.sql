-- Share of each business's net sales by dining option.
SELECT business_id, dining_option_id, lines, net_sales,
       CASE WHEN sum(net_sales) OVER (PARTITION BY business_id) <> 0
            THEN net_sales / sum(net_sales) OVER (PARTITION BY business_id) END AS sales_share
FROM (SELECT business_id, dining_option_id, count(*) AS lines, sum(price) AS net_sales FROM ({sales_lines}) GROUP BY ALL)
