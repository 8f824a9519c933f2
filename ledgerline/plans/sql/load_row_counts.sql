-- Documents, checks and line items carried by each counted page of accepted requests.
WITH cp AS ({landed_pages}),
ok AS (SELECT * FROM cp WHERE reason IS NULL),
docs AS (
  SELECT request_id, page, json_extract(payload, '$[' || i || ']') AS doc
  FROM (SELECT ok.*, unnest(range(n_docs)) AS i FROM ok WHERE n_docs > 0)
),
per_doc AS (
  SELECT request_id, page,
         coalesce(CASE WHEN json_type(doc, '$.checks') = 'ARRAY' THEN json_array_length(doc, '$.checks') END, 0) AS checks,
         coalesce((SELECT sum(CASE WHEN json_type(c, '$.selections') = 'ARRAY' THEN json_array_length(c, '$.selections') ELSE 0 END)
                   FROM (SELECT unnest(CASE WHEN json_type(doc, '$.checks') = 'ARRAY' THEN json_extract(doc, '$.checks[*]') ELSE [] END) AS c)), 0) AS selections
  FROM docs
),
sums AS (SELECT request_id, page, sum(checks) AS checks, sum(selections) AS selections FROM per_doc GROUP BY ALL)
SELECT ok.request_id, ok.page, ok.business_id, ok.feed, ok.extract_date,
       CAST(ok.n_docs AS BIGINT) AS documents,
       CAST(CASE WHEN ok.feed = 'orders' THEN coalesce(s.checks, 0) ELSE 0 END AS BIGINT) AS checks,
       CAST(CASE WHEN ok.feed = 'orders' THEN coalesce(s.selections, 0) ELSE 0 END AS BIGINT) AS selections
FROM ok LEFT JOIN sums s USING (request_id, page)
