-- Documents of counted pages of accepted requests, as JSON values (helper).
WITH cp AS ({landed_pages}),
ok AS (SELECT * FROM cp WHERE reason IS NULL AND n_docs > 0),
idx AS (SELECT ok.*, unnest(range(n_docs)) AS i FROM ok)
SELECT request_id, business_id, feed, extract_date, page, fetched_at, CAST(i + 1 AS INTEGER) AS position,
       json_extract(payload, '$[' || i || ']') AS doc
FROM idx
