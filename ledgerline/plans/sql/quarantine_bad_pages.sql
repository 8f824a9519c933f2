-- Rejected landed requests with the reason and the number of distinct stored pages.
WITH cp AS ({landed_pages}),
bad AS (SELECT DISTINCT request_id, business_id, feed, extract_date, reason FROM cp WHERE reason IS NOT NULL),
stored AS (SELECT request_id, count(DISTINCT page) AS stored_pages FROM api_responses GROUP BY request_id)
SELECT b.request_id, b.business_id, b.feed, b.extract_date, b.reason, s.stored_pages
FROM bad b JOIN stored s USING (request_id)
