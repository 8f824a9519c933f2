-- Orders whose paid or refunded amount differs between their first and newest version.
WITH docs AS (
  SELECT doc ->> '$.guid' AS order_id, business_id, fetched_at, request_id, page, position, doc,
         try_strptime(left(doc ->> '$.modifiedDate', 19), '%Y-%m-%dT%H:%M:%S') AS modified,
         CAST(try_strptime(left(doc ->> '$.openedDate', 19), '%Y-%m-%dT%H:%M:%S') - INTERVAL 7 HOURS AS DATE) AS business_date
  FROM ({tender_documents}) WHERE (doc ->> '$.guid') IS NOT NULL
),
payments AS (
  SELECT request_id, page, position, unnest(CAST(json_extract(c, '$.payments') AS JSON[])) AS p
  FROM (SELECT request_id, page, position, unnest(CAST(json_extract(doc, '$.checks') AS JSON[])) AS c FROM docs)
),
sums AS (
  SELECT request_id, page, position, sum(CAST(p ->> '$.amount' AS DECIMAL(18,2))) AS paid,
         sum(coalesce(CAST(p ->> '$.refund.refundAmount' AS DECIMAL(18,2)), 0) + coalesce(CAST(p ->> '$.refund.tipRefundAmount' AS DECIMAL(18,2)), 0)) AS refunded
  FROM payments WHERE (p ->> '$.paymentStatus') IS DISTINCT FROM 'VOIDED' GROUP BY ALL
),
versions AS (
  SELECT order_id, business_id, business_date, coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded,
         row_number() OVER (PARTITION BY order_id ORDER BY fetched_at, request_id, page, position) AS from_first,
         row_number() OVER (PARTITION BY order_id ORDER BY modified DESC NULLS LAST, request_id DESC, page DESC, position DESC) AS from_newest
  FROM docs LEFT JOIN sums USING (request_id, page, position)
)
SELECT n.order_id, n.business_id, n.business_date, f.paid AS paid_first, n.paid AS paid_now,
       f.refunded AS refunded_first, n.refunded AS refunded_now
FROM versions n JOIN versions f ON f.order_id = n.order_id AND f.from_first = 1
WHERE n.from_newest = 1 AND (f.paid, f.refunded) IS DISTINCT FROM (n.paid, n.refunded)
