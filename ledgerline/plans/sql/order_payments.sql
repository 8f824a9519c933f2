-- Payments nested in the checks of the newest order documents.
WITH checks AS (
  SELECT order_id, business_id, business_date, unnest(CAST(json_extract(doc, '$.checks') AS JSON[])) AS c FROM ({newest_tender_orders})
),
paid AS (
  SELECT order_id, business_id, business_date, c ->> '$.guid' AS check_id, unnest(CAST(json_extract(c, '$.payments') AS JSON[])) AS p FROM checks
)
SELECT p ->> '$.guid' AS payment_id, check_id, order_id, business_id, business_date,
       CAST(try_strptime(p ->> '$.paidBusinessDate', '%Y%m%d') AS DATE) AS paid_date,
       p ->> '$.type' AS payment_type, p ->> '$.paymentStatus' AS status,
       CAST(p ->> '$.amount' AS DECIMAL(18,2)) AS amount, CAST(p ->> '$.tipAmount' AS DECIMAL(18,2)) AS tip,
       CAST(p ->> '$.refund.refundAmount' AS DECIMAL(18,2)) AS refund,
       CAST(p ->> '$.refund.tipRefundAmount' AS DECIMAL(18,2)) AS tip_refund
FROM paid
