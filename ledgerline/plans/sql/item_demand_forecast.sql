-- Next week's daily quantity per business and item: the same-weekday mean of the last four weeks.
WITH sold AS (SELECT * FROM ({sales_lines}) WHERE business_date <= DATE '2025-10-31' AND item_id IS NOT NULL),
r AS (SELECT * FROM sold WHERE business_date >= DATE '2025-10-04'),
per AS (SELECT business_id, item_id, isodow(business_date) AS wd, sum(quantity) / 4.0 AS q FROM r GROUP BY ALL),
items AS (SELECT DISTINCT business_id, item_id FROM sold),
days AS (SELECT CAST(d AS DATE) AS forecast_date FROM generate_series(DATE '2025-11-01', DATE '2025-11-07', INTERVAL 1 DAY) g(d))
SELECT i.business_id, i.item_id, days.forecast_date, coalesce(per.q, 0) AS predicted_quantity
FROM items i CROSS JOIN days
LEFT JOIN per ON per.business_id = i.business_id AND per.item_id = i.item_id AND per.wd = isodow(days.forecast_date)
