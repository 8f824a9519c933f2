-- Employee rows from accepted landed employee documents.
SELECT
  CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS "employee_id",
  CASE WHEN json_type(d.doc, '$.entityType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.entityType') END AS "entityType",
  CASE WHEN json_type(d.doc, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.externalId') END AS "externalId",
  CASE WHEN json_type(d.doc, '$.v2EmployeeGuid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.v2EmployeeGuid') END AS "v2EmployeeGuid",
  CASE WHEN json_type(d.doc, '$.lastName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.lastName') END AS "lastName",
  CASE WHEN json_type(d.doc, '$.phoneNumberCountryCode') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.phoneNumberCountryCode') END AS "phoneNumberCountryCode",
  CASE WHEN json_type(d.doc, '$.firstName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.firstName') END AS "firstName",
  CASE WHEN json_type(d.doc, '$.chosenName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.chosenName') END AS "chosenName",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.createdDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.createdDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "createdDate",
  CASE WHEN json_type(d.doc, '$.phoneNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.phoneNumber') END AS "phoneNumber",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.deleted') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deleted') END AS BOOLEAN) AS "deleted",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.deletedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deletedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "deletedDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.modifiedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.modifiedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "modifiedDate",
  CASE WHEN json_type(d.doc, '$.externalEmployeeId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.externalEmployeeId') END AS "externalEmployeeId",
  CASE WHEN json_type(d.doc, '$.email') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.email') END AS "email",
  d.business_id AS restaurant_external_id, b.name AS restaurant_name, b.address AS restaurant_address,
  d.extract_date
FROM ({landed_documents}) d
LEFT JOIN businesses b ON b.external_id = d.business_id
WHERE d.feed = 'employees'
