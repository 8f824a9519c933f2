-- Current checks whose amount or tax differs from their live line items.
WITH l AS (
  SELECT check_id, sum(price) AS la, sum(coalesce(tax, 0)) AS lt
  FROM ({latest_order_check_selections}) WHERE voided IS NOT TRUE GROUP BY check_id
),
r AS (
  SELECT c.check_id, c.order_id, c.amount, coalesce(l.la, 0) AS line_amount, c.taxAmount AS tax_amount,
         coalesce(l.lt, 0) AS line_tax, c.amount - coalesce(l.la, 0) AS difference
  FROM ({latest_order_checks}) c LEFT JOIN l ON l.check_id = c.check_id
)
SELECT * FROM r WHERE amount IS NULL OR tax_amount IS NULL OR amount <> line_amount OR tax_amount <> line_tax
