-- Staging rows per business, day and table after reloading every landed window.
WITH loads AS (
  SELECT DISTINCT business_id, extract_date FROM ({landed_pages})
  WHERE reason IS NULL AND feed IN ('orders', 'time_entries') AND n_docs > 0
),
o AS (SELECT d.business_id, d.extract_date FROM ({landed_documents}) d WHERE d.feed = 'orders'),
c AS (
  SELECT d.business_id, d.extract_date, unnest(json_extract(d.doc, '$.checks[*]')) AS c
  FROM ({landed_documents}) d WHERE d.feed = 'orders' AND json_type(d.doc, '$.checks') = 'ARRAY'
),
s AS (
  SELECT business_id, extract_date, unnest(json_extract(c, '$.selections[*]')) AS s
  FROM c WHERE json_type(c, '$.selections') = 'ARRAY'
),
t AS (SELECT d.business_id, d.extract_date FROM ({landed_documents}) d WHERE d.feed = 'time_entries'),
counts AS (
  SELECT business_id, extract_date, 'pos_orders' AS table_name, count(*) AS row_count FROM o GROUP BY ALL
  UNION ALL SELECT business_id, extract_date, 'order_checks', count(*) FROM c GROUP BY ALL
  UNION ALL SELECT business_id, extract_date, 'order_check_selections', count(*) FROM s GROUP BY ALL
  UNION ALL SELECT business_id, extract_date, 'time_entries', count(*) FROM t GROUP BY ALL
)
SELECT counts.* FROM counts JOIN loads USING (business_id, extract_date)
