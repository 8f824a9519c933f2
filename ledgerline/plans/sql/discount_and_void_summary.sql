-- Monthly voided lines and discounts per business.
SELECT o.restaurant_external_id AS business_id, date_trunc('month', o.business_date)::DATE AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE s.voided) AS voided_lines,
       coalesce(sum(s.price) FILTER (WHERE s.voided), 0) AS voided_amount,
       count(*) FILTER (WHERE s.voided IS NOT TRUE AND s.preDiscountPrice > s.price) AS discounted_lines,
       coalesce(sum(s.preDiscountPrice - s.price) FILTER (WHERE s.voided IS NOT TRUE AND s.preDiscountPrice > s.price), 0) AS discount_amount
FROM ({latest_order_check_selections}) s JOIN ({valid_current_orders}) o ON o.order_id = s.order_id
GROUP BY ALL
