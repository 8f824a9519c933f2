-- Daily checks and value per business and payment status.
SELECT o.restaurant_external_id AS business_id, o.business_date, c.paymentStatus AS payment_status, count(*) AS checks,
       coalesce(sum(c.totalAmount), 0) AS total_amount
FROM ({latest_order_checks}) c JOIN ({valid_current_orders}) o ON o.order_id = c.order_id
GROUP BY ALL
