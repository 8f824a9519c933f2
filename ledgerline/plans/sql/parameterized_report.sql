-- Check totals per business and local opening date for the seven days up to the run date.
SELECT o.restaurant_external_id AS business_id, CAST(o.openedDate - INTERVAL 7 HOUR AS DATE) AS business_date,
       count(DISTINCT o.order_id) AS orders, sum(c.totalAmount) AS total_amount
FROM ({latest_pos_orders}) o JOIN ({latest_order_checks}) c ON c.order_id = o.order_id
WHERE o.deleted = false AND o.voidDate IS NULL AND o.createdInTestMode = false
  AND CAST(o.openedDate - INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2025-10-25' AND DATE '2025-10-31'
GROUP BY ALL
