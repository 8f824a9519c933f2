-- Monthly share of promised orders closed late, and by how much.
SELECT restaurant_external_id AS business_id, date_trunc('month', business_date)::DATE AS month, count(*) AS orders,
       count(*) FILTER (WHERE closedDate > promisedDate) AS late_orders,
       count(*) FILTER (WHERE closedDate > promisedDate) / count(*) AS late_share,
       avg(epoch(closedDate - promisedDate) / 60.0) FILTER (WHERE closedDate > promisedDate) AS avg_minutes_late,
       max(epoch(closedDate - promisedDate) / 60.0) FILTER (WHERE closedDate > promisedDate) AS max_minutes_late
FROM ({valid_current_orders}) WHERE promisedDate IS NOT NULL AND closedDate IS NOT NULL
GROUP BY ALL
