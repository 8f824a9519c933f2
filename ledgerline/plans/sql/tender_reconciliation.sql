-- Amounts due and paid per business and day, from the checks of counting orders and their payments.
WITH due AS (
  SELECT order_id, business_id, business_date, c ->> '$.guid' AS check_id, coalesce(CAST(c ->> '$.totalAmount' AS DECIMAL(18,2)), 0) AS due
  FROM (SELECT *, unnest(CAST(json_extract(doc, '$.checks') AS JSON[])) AS c FROM ({newest_tender_orders}) WHERE counts)
),
paid AS (
  SELECT check_id, sum(amount) AS paid, sum(tip) AS tips, sum(refund) AS refunded
  FROM ({order_payments}) WHERE status IS DISTINCT FROM 'VOIDED' GROUP BY check_id
)
SELECT business_id, business_date, count(*) AS checks, sum(due) AS due, sum(coalesce(paid, 0)) AS paid,
       sum(coalesce(tips, 0)) AS tips, sum(coalesce(refunded, 0)) AS refunded, sum(coalesce(paid, 0)) - sum(due) AS difference,
       count(*) FILTER (WHERE coalesce(paid, 0) <> due) AS unbalanced_checks
FROM due LEFT JOIN paid USING (check_id)
GROUP BY business_id, business_date
