-- Time-entry staging rows from accepted landed documents.
SELECT
  CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS "time_entry_id",
  CASE WHEN json_type(d.doc, '$.entityType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.entityType') END AS "entityType",
  CASE WHEN json_type(d.doc, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.externalId') END AS "externalId",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.nonCashSales') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.nonCashSales') END AS DECIMAL(18,2)) AS "nonCashSales",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.outDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.outDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "outDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.overtimeHours') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.overtimeHours') END AS DECIMAL(12,6)) AS "overtimeHours",
  CASE WHEN json_type(d.doc, '$.breaks') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.breaks') END AS "breaks",
  CASE WHEN json_type(d.doc, '$.shiftReference') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.shiftReference') END AS "shiftReference",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.nonCashGratuityServiceCharges') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.nonCashGratuityServiceCharges') END AS DECIMAL(18,2)) AS "nonCashGratuityServiceCharges",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.inDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.inDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "inDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.regularHours') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.regularHours') END AS DECIMAL(12,6)) AS "regularHours",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.tipsWithheld') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.tipsWithheld') END AS DECIMAL(18,2)) AS "tipsWithheld",
  CASE WHEN regexp_full_match(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, '[0-9]{8}') THEN CAST(try_strptime(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, '%Y%m%d') AS DATE) ELSE TRY_CAST(left(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, 10) AS DATE) END AS "businessDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.cashGratuityServiceCharges') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.cashGratuityServiceCharges') END AS DECIMAL(18,2)) AS "cashGratuityServiceCharges",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.createdDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.createdDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "createdDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.deleted') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deleted') END AS BOOLEAN) AS "deleted",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.deletedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deletedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "deletedDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.cashSales') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.cashSales') END AS DECIMAL(18,2)) AS "cashSales",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.hourlyWage') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.hourlyWage') END AS DECIMAL(18,2)) AS "hourlyWage",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.nonCashTips') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.nonCashTips') END AS DECIMAL(18,2)) AS "nonCashTips",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.modifiedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.modifiedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "modifiedDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.declaredCashTips') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.declaredCashTips') END AS DECIMAL(18,2)) AS "declaredCashTips",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.autoClockedOut') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.autoClockedOut') END AS BOOLEAN) AS "autoClockedOut",
  CASE WHEN json_type(d.doc, '$.employeeReference') = 'OBJECT' THEN CASE WHEN json_type(d.doc, '$.employeeReference.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.employeeReference.guid') END END AS "employee_id",
  CASE WHEN json_type(d.doc, '$.jobReference') = 'OBJECT' THEN CASE WHEN json_type(d.doc, '$.jobReference.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.jobReference.guid') END END AS "job_id",
  d.business_id AS restaurant_external_id, b.name AS restaurant_name, b.address AS restaurant_address,
  d.extract_date
FROM ({landed_documents}) d
LEFT JOIN businesses b ON b.external_id = d.business_id
WHERE d.feed = 'time_entries'
