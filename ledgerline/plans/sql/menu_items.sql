-- One name per menu item: most lines regardless of case, then most lines by spelling.
WITH lines AS (
  SELECT *, regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name FROM ({sales_lines}) WHERE item_id IS NOT NULL
),
spelled AS (
  SELECT item_id, name, lower(name) AS plain, count(*) AS lines, sum(count(*)) OVER (PARTITION BY item_id, lower(name)) AS alike
  FROM lines WHERE name <> '' GROUP BY item_id, name
),
named AS (
  SELECT item_id, name FROM spelled QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY alike DESC, plain, lines DESC, name) = 1
)
SELECT item_id, any_value(named.name) AS item_name, count(DISTINCT item_name) AS spellings, count(DISTINCT business_id) AS businesses,
       count(*) AS lines, min(business_date) AS first_sold, max(business_date) AS last_sold
FROM lines LEFT JOIN named USING (item_id) GROUP BY item_id
