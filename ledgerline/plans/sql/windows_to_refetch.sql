-- Business-day windows of the landed days without an accepted request.
WITH days AS (
  SELECT unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY))::DATE AS day FROM api_responses
),
accepted AS (SELECT DISTINCT business_id, feed, extract_date FROM ({landed_pages}) WHERE reason IS NULL),
tried AS (
  SELECT business_id, feed, extract_date, count(DISTINCT request_id) AS attempts, max(fetched_at) AS last_fetched
  FROM api_responses GROUP BY ALL
)
SELECT b.external_id AS business_id, f.feed, d.day AS request_date,
       strftime(d.day, '%Y-%m-%d') || 'T00:00:00.000+0400' AS window_start,
       strftime(d.day, '%Y-%m-%d') || 'T23:59:59.000+0400' AS window_end, coalesce(t.attempts, 0) AS attempts, t.last_fetched
FROM businesses b CROSS JOIN (VALUES ('time_entries'), ('orders')) f(feed) CROSS JOIN days d
ANTI JOIN accepted a ON a.business_id = b.external_id AND a.feed = f.feed AND a.extract_date = d.day
LEFT JOIN tried t ON t.business_id = b.external_id AND t.feed = f.feed AND t.extract_date = d.day
