-- Stamped business name and address history with first and last local dates seen.
WITH s AS (
  SELECT restaurant_external_id, restaurant_name, restaurant_address, CAST(openedDate - INTERVAL 7 HOUR AS DATE) AS d FROM pos_orders
  UNION ALL
  SELECT restaurant_external_id, restaurant_name, restaurant_address, CAST(inDate - INTERVAL 7 HOUR AS DATE) FROM time_entries
),
p AS (
  SELECT restaurant_external_id, restaurant_name, restaurant_address, min(d) AS first_seen, max(d) AS last_seen, count(*) AS rows
  FROM s GROUP BY ALL
)
SELECT p.restaurant_external_id AS business_id, p.restaurant_name AS business_name, p.restaurant_address AS business_address,
       p.first_seen, p.last_seen, p.rows,
       coalesce(b.external_id IS NOT NULL AND p.restaurant_name IS NOT DISTINCT FROM b.name
                AND p.restaurant_address IS NOT DISTINCT FROM b.address, false) AS is_current
FROM p LEFT JOIN businesses b ON b.external_id = p.restaurant_external_id
