-- Monthly taxable and exempt check amounts and tax per business.
SELECT o.restaurant_external_id AS business_id, date_trunc('month', o.business_date)::DATE AS month, count(*) AS checks,
       coalesce(sum(c.amount) FILTER (WHERE c.taxExempt IS NOT TRUE), 0) AS taxable_sales,
       coalesce(sum(c.amount) FILTER (WHERE c.taxExempt), 0) AS exempt_sales,
       coalesce(sum(c.taxAmount), 0) AS tax
FROM ({latest_order_checks}) c JOIN ({valid_current_orders}) o ON o.order_id = c.order_id
GROUP BY ALL
