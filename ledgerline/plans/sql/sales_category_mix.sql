-- Monthly lines, quantity and net sales per business and sales category.
SELECT business_id, date_trunc('month', business_date)::DATE AS month, sales_category_id, count(*) AS lines,
       sum(quantity) AS quantity, sum(price) AS net_sales
FROM ({sales_lines}) GROUP BY ALL
