-- Items making up at least one percent of their business's live lines, with their line counts.
WITH c AS (SELECT business_id, item_id, count(*) AS c FROM ({sales_lines}) GROUP BY ALL),
n AS (SELECT business_id, sum(c) AS n FROM c GROUP BY ALL)
SELECT c.business_id, c.item_id, c.c AS est_lines FROM c JOIN n USING (business_id)
WHERE c.item_id IS NOT NULL AND c.c >= 0.01 * n.n
