-- Counted pages of every request with the request's verdict (helper for the landed-page queries).
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at) AS copy_no FROM api_responses
  ) WHERE copy_no = 1
),
info AS (
  SELECT request_id, business_id, feed, extract_date, page, http_status, fetched_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END AS is_array,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'ARRAY' THEN CAST(json_array_length(payload) AS BIGINT) END END AS n_docs
  FROM pages
),
fe AS (
  SELECT request_id, min(page) FILTER (WHERE is_array AND n_docs = 0) AS first_empty FROM info GROUP BY request_id
),
counted AS (
  SELECT i.* FROM info i JOIN fe USING (request_id)
  WHERE CASE WHEN i.feed = 'orders' THEN fe.first_empty IS NULL OR i.page <= fe.first_empty ELSE i.page = 1 END
),
verdict AS (
  SELECT request_id,
         CASE WHEN bool_or(http_status <> 200) THEN 'status' WHEN bool_or(NOT is_array) THEN 'body' END AS reason
  FROM counted GROUP BY request_id
)
SELECT c.*, v.reason FROM counted c JOIN verdict v USING (request_id)
