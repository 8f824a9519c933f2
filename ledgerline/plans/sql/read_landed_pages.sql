-- One row per document of each counted page of accepted requests.
WITH cp AS ({landed_pages}),
ok AS (SELECT * FROM cp WHERE reason IS NULL AND n_docs > 0),
idx AS (SELECT ok.*, unnest(range(n_docs)) AS i FROM ok)
SELECT request_id, business_id, feed, extract_date, page, CAST(i + 1 AS INTEGER) AS position,
       CAST(json_extract(payload, '$[' || i || ']') AS VARCHAR) AS document
FROM idx
