-- Cash drawer movements of accepted pages, which end with an empty one like order pages.
WITH api_responses AS (SELECT * REPLACE ('orders' AS feed) FROM tender_responses WHERE feed = 'cash_entries')
SELECT doc ->> '$.guid' AS cash_entry_id, CASE WHEN json_type(doc, '$.type') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '$.type' END AS type, CAST(doc ->> '$.amount' AS DECIMAL(18,2)) AS amount,
       CASE WHEN json_type(doc, '$.reason') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '$.reason' END AS reason, try_strptime(left(doc ->> '$.date', 19), '%Y-%m-%dT%H:%M:%S') AS date,
       CAST(doc ->> '$.approved' AS BOOLEAN) AS approved, doc ->> '$.employee1.guid' AS employee_id,
       doc ->> '$.employee2.guid' AS approver_id, doc ->> '$.cashDrawer.guid' AS cash_drawer_id,
       d.business_id AS restaurant_external_id, b.name AS restaurant_name, b.address AS restaurant_address, d.extract_date
FROM ({landed_documents}) d LEFT JOIN businesses b ON b.external_id = d.business_id
