-- One row per valid current order with check totals and net line sales.
WITH c AS (
  SELECT order_id, count(*) AS checks, sum(totalAmount) AS order_total, sum(taxAmount) AS tax_total
  FROM ({latest_order_checks}) GROUP BY order_id
),
l AS (SELECT order_id, sum(price) AS net_sales, count(*) AS lines FROM ({sales_lines}) GROUP BY order_id)
SELECT o.order_id, o.restaurant_external_id AS business_id, o.restaurant_name AS business_name, o.opened_local,
       o.business_date, o.source, o.server_id, o.numberOfGuests AS guests, coalesce(c.checks, 0) AS checks,
       c.order_total, c.tax_total, coalesce(l.net_sales, 0) AS net_sales, coalesce(l.lines, 0) AS lines
FROM ({valid_current_orders}) o LEFT JOIN c ON c.order_id = o.order_id LEFT JOIN l ON l.order_id = o.order_id
