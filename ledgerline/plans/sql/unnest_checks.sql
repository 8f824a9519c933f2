-- One staging row per check nested in accepted landed order documents.
WITH checks AS (
  SELECT d.extract_date, CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS order_guid, unnest(json_extract(d.doc, '$.checks[*]')) AS c
  FROM ({landed_documents}) d
  WHERE d.feed = 'orders' AND json_type(d.doc, '$.checks') = 'ARRAY'
)
SELECT
  CASE WHEN json_type(c, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.guid') END AS "check_id",
  CASE WHEN json_type(c, '$.entityType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.entityType') END AS "entityType",
  CASE WHEN json_type(c, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.externalId') END AS "externalId",
  CASE WHEN json_type(c, '$.displayNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.displayNumber') END AS "displayNumber",
  try_strptime(left(CASE WHEN json_type(c, '$.voidDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.voidDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "voidDate",
  TRY_CAST(CASE WHEN json_type(c, '$.duration') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.duration') END AS BIGINT) AS "duration",
  CASE WHEN json_type(c, '$.openedBy') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.openedBy') END AS "openedBy",
  try_strptime(left(CASE WHEN json_type(c, '$.paidDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.paidDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "paidDate",
  CASE WHEN json_type(c, '$.appliedLoyaltyInfo') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.appliedLoyaltyInfo') END AS "appliedLoyaltyInfo",
  TRY_CAST(CASE WHEN json_type(c, '$.voided') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.voided') END AS BOOLEAN) AS "voided",
  CASE WHEN json_type(c, '$.paymentStatus') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.paymentStatus') END AS "paymentStatus",
  TRY_CAST(CASE WHEN json_type(c, '$.amount') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.amount') END AS DECIMAL(18,2)) AS "amount",
  CASE WHEN json_type(c, '$.tabName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.tabName') END AS "tabName",
  TRY_CAST(CASE WHEN json_type(c, '$.taxExempt') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.taxExempt') END AS BOOLEAN) AS "taxExempt",
  CASE WHEN json_type(c, '$.taxExemptionAccount') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.taxExemptionAccount') END AS "taxExemptionAccount",
  try_strptime(left(CASE WHEN json_type(c, '$.openedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.openedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "openedDate",
  TRY_CAST(CASE WHEN json_type(c, '$.totalAmount') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.totalAmount') END AS DECIMAL(18,2)) AS "totalAmount",
  CASE WHEN regexp_full_match(CASE WHEN json_type(c, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.voidBusinessDate') END, '[0-9]{8}') THEN CAST(try_strptime(CASE WHEN json_type(c, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.voidBusinessDate') END, '%Y%m%d') AS DATE) ELSE TRY_CAST(left(CASE WHEN json_type(c, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.voidBusinessDate') END, 10) AS DATE) END AS "voidBusinessDate",
  try_strptime(left(CASE WHEN json_type(c, '$.createdDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.createdDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "createdDate",
  TRY_CAST(CASE WHEN json_type(c, '$.deleted') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.deleted') END AS BOOLEAN) AS "deleted",
  try_strptime(left(CASE WHEN json_type(c, '$.closedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.closedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "closedDate",
  try_strptime(left(CASE WHEN json_type(c, '$.deletedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.deletedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "deletedDate",
  try_strptime(left(CASE WHEN json_type(c, '$.modifiedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.modifiedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "modifiedDate",
  TRY_CAST(CASE WHEN json_type(c, '$.taxAmount') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.taxAmount') END AS DECIMAL(18,2)) AS "taxAmount",
  CASE WHEN json_type(c, '$.customer') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.customer') END AS "customer",
  CASE WHEN json_exists(c, '$.order_id') THEN CASE WHEN json_type(c, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.order_id') END ELSE order_guid END AS order_id,
  extract_date
FROM checks
