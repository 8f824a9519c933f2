-- Requests for the 28 days ending on the run date: one per business, windowed feed and day.
SELECT b.external_id AS business_id, f.feed, CAST(d AS DATE) AS request_date,
       strftime(CAST(d AS DATE), '%Y-%m-%d') || 'T00:00:00.000+0400' AS window_start,
       strftime(CAST(d AS DATE), '%Y-%m-%d') || 'T23:59:59.000+0400' AS window_end
FROM businesses b
CROSS JOIN (VALUES ('time_entries'), ('orders')) f(feed)
CROSS JOIN generate_series(DATE '2025-10-04', DATE '2025-10-31', INTERVAL 1 DAY) g(d)
