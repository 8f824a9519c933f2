-- Daily lines, quantity, net sales and tax per business and item.
SELECT business_id, business_date, item_id, count(*) AS lines, sum(quantity) AS quantity, sum(price) AS net_sales, sum(tax) AS tax
FROM ({sales_lines}) GROUP BY ALL
