-- Ten best-selling items of each business by net sales.
SELECT business_id, rank, item_id, net_sales, quantity FROM (
  SELECT business_id, item_id, sum(price) AS net_sales, sum(quantity) AS quantity,
         CAST(row_number() OVER (PARTITION BY business_id ORDER BY sum(price) DESC, item_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({sales_lines}) GROUP BY business_id, item_id
) WHERE rank <= 10
