-- Order staging rows from accepted landed order documents.
SELECT
  CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS "order_id",
  CASE WHEN json_type(d.doc, '$.entityType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.entityType') END AS "entityType",
  CASE WHEN json_type(d.doc, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.externalId') END AS "externalId",
  CASE WHEN json_type(d.doc, '$.revenueCenter') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.revenueCenter') END AS "revenueCenter",
  CASE WHEN json_type(d.doc, '$.displayNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.displayNumber') END AS "displayNumber",
  CASE WHEN json_type(d.doc, '$.source') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.source') END AS "source",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.voidDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.voidDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "voidDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.paidDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.paidDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "paidDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.voided') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.voided') END AS BOOLEAN) AS "voided",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.estimatedFulfillmentDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.estimatedFulfillmentDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "estimatedFulfillmentDate",
  CASE WHEN json_type(d.doc, '$.requiredPrepTime') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.requiredPrepTime') END AS "requiredPrepTime",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.openedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.openedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "openedDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.deletedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deletedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "deletedDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.modifiedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.modifiedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "modifiedDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.promisedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.promisedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "promisedDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.createdInTestMode') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.createdInTestMode') END AS BOOLEAN) AS "createdInTestMode",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.duration') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.duration') END AS BIGINT) AS "duration",
  CASE WHEN regexp_full_match(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, '[0-9]{8}') THEN CAST(try_strptime(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, '%Y%m%d') AS DATE) ELSE TRY_CAST(left(CASE WHEN json_type(d.doc, '$.businessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.businessDate') END, 10) AS DATE) END AS "businessDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.excessFood') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.excessFood') END AS BOOLEAN) AS "excessFood",
  CASE WHEN json_type(d.doc, '$.table') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.table') END AS "table",
  CASE WHEN json_type(d.doc, '$.approvalStatus') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.approvalStatus') END AS "approvalStatus",
  CASE WHEN json_type(d.doc, '$.deliveryInfo') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deliveryInfo') END AS "deliveryInfo",
  CASE WHEN json_type(d.doc, '$.serviceArea') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.serviceArea') END AS "serviceArea",
  CASE WHEN json_type(d.doc, '$.curbsidePickupInfo') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.curbsidePickupInfo') END AS "curbsidePickupInfo",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.numberOfGuests') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.numberOfGuests') END AS INT) AS "numberOfGuests",
  CASE WHEN json_type(d.doc, '$.diningOption') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.diningOption') END AS "diningOption",
  CASE WHEN json_type(d.doc, '$.appliedPackagingInfo') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.appliedPackagingInfo') END AS "appliedPackagingInfo",
  CASE WHEN regexp_full_match(CASE WHEN json_type(d.doc, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.voidBusinessDate') END, '[0-9]{8}') THEN CAST(try_strptime(CASE WHEN json_type(d.doc, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.voidBusinessDate') END, '%Y%m%d') AS DATE) ELSE TRY_CAST(left(CASE WHEN json_type(d.doc, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.voidBusinessDate') END, 10) AS DATE) END AS "voidBusinessDate",
  TRY_CAST(CASE WHEN json_type(d.doc, '$.deleted') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.deleted') END AS BOOLEAN) AS "deleted",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.createdDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.createdDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "createdDate",
  try_strptime(left(CASE WHEN json_type(d.doc, '$.closedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.closedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "closedDate",
  CASE WHEN json_type(d.doc, '$.channelGuid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.channelGuid') END AS "channelGuid",
  CASE WHEN json_type(d.doc, '$.server') = 'OBJECT' THEN CASE WHEN json_type(d.doc, '$.server.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.server.guid') END END AS "server_id",
  d.business_id AS restaurant_external_id, b.name AS restaurant_name, b.address AS restaurant_address,
  d.extract_date
FROM ({landed_documents}) d
LEFT JOIN businesses b ON b.external_id = d.business_id
WHERE d.feed = 'orders'
