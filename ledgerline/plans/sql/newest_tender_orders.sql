-- The newest document of each order that was landed with payments (helper).
SELECT doc ->> '$.guid' AS order_id, business_id, doc,
       CAST(try_strptime(left(doc ->> '$.openedDate', 19), '%Y-%m-%dT%H:%M:%S') - INTERVAL 7 HOURS AS DATE) AS business_date,
       coalesce((doc ->> '$.deleted') = 'false' AND (doc ->> '$.createdInTestMode') = 'false'
                AND try_strptime(left(doc ->> '$.voidDate', 19), '%Y-%m-%dT%H:%M:%S') IS NULL, false) AS counts
FROM ({tender_documents})
WHERE (doc ->> '$.guid') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc ->> '$.guid' ORDER BY
  try_strptime(left(doc ->> '$.modifiedDate', 19), '%Y-%m-%dT%H:%M:%S') DESC NULLS LAST, request_id DESC, page DESC, position DESC) = 1
