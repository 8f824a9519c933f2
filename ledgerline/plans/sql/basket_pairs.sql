-- Item pairs bought together on one check in at least 20 baskets of a business.
WITH b AS (
  SELECT DISTINCT check_id, business_id, item_id FROM ({sales_lines}) WHERE check_id IS NOT NULL AND item_id IS NOT NULL
),
baskets AS (SELECT business_id, count(DISTINCT check_id) AS n FROM ({sales_lines}) WHERE check_id IS NOT NULL GROUP BY ALL),
single AS (SELECT business_id, item_id, count(*) AS c FROM b GROUP BY ALL),
pairs AS (
  SELECT x.business_id, x.item_id AS item_a, y.item_id AS item_b, count(*) AS pair_baskets
  FROM b x JOIN b y ON x.check_id = y.check_id AND x.item_id < y.item_id
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.business_id, p.item_a, p.item_b, p.pair_baskets, p.pair_baskets / n.n AS support,
       p.pair_baskets / a.c AS confidence, p.pair_baskets * n.n / (a.c * bb.c) AS lift
FROM pairs p JOIN baskets n USING (business_id)
JOIN single a ON a.business_id = p.business_id AND a.item_id = p.item_a
JOIN single bb ON bb.business_id = p.business_id AND bb.item_id = p.item_b
