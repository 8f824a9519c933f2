-- Live lines of valid current orders.
SELECT s.selection_id, s.order_id, s.check_id, o.restaurant_external_id AS business_id, o.opened_local, o.business_date,
       s.itemId AS item_id, s.displayName AS item_name, s.salesCategoryId AS sales_category_id,
       s.diningOptionId AS dining_option_id, s.quantity, s.receiptLinePrice AS unit_price,
       s.preDiscountPrice AS pre_discount_price, s.price, s.tax
FROM ({latest_order_check_selections}) s
JOIN ({valid_current_orders}) o ON o.order_id = s.order_id
WHERE s.voided IS NOT TRUE
