-- Every unit price charged per business and item with first and last day seen.
SELECT business_id, item_id, unit_price, min(business_date) AS first_seen, max(business_date) AS last_seen, count(*) AS lines
FROM ({sales_lines}) GROUP BY ALL
