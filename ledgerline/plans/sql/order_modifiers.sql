-- Modifiers of line items at every depth.
WITH RECURSIVE lines AS (
  SELECT order_id, business_id, unnest(CAST(json_extract(c, '$.selections') AS JSON[])) AS line
  FROM (SELECT order_id, business_id, unnest(CAST(json_extract(doc, '$.checks') AS JSON[])) AS c FROM ({newest_tender_orders}))
),
nested AS (
  SELECT order_id, business_id, line ->> '$.guid' AS selection_id, line ->> '$.guid' AS parent_id, 1 AS depth,
         unnest(CAST(json_extract(line, '$.modifiers') AS JSON[])) AS m FROM lines
  UNION ALL
  SELECT order_id, business_id, selection_id, m ->> '$.guid', depth + 1, unnest(CAST(json_extract(m, '$.modifiers') AS JSON[])) FROM nested
)
SELECT m ->> '$.guid' AS modifier_id, parent_id, selection_id, order_id, business_id, depth, m ->> '$.displayName' AS modifier_name,
       CAST(m ->> '$.price' AS DECIMAL(18,2)) AS price, CAST(m ->> '$.quantity' AS DECIMAL(12,3)) AS quantity,
       CAST(m ->> '$.voided' AS BOOLEAN) AS voided
FROM nested
