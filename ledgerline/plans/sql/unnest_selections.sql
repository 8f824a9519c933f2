-- One staging row per line item nested in each check of accepted landed order documents.
WITH checks AS (
  SELECT d.extract_date, CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS order_guid, unnest(json_extract(d.doc, '$.checks[*]')) AS c
  FROM ({landed_documents}) d
  WHERE d.feed = 'orders' AND json_type(d.doc, '$.checks') = 'ARRAY'
),
sels AS (
  SELECT extract_date, order_guid, CASE WHEN json_type(c, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(c, '$.guid') END AS check_guid, unnest(json_extract(c, '$.selections[*]')) AS s
  FROM checks WHERE json_type(c, '$.selections') = 'ARRAY'
)
SELECT
  CASE WHEN json_type(s, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.guid') END AS "selection_id",
  CASE WHEN json_type(s, '$.entityType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.entityType') END AS "entityType",
  CASE WHEN json_type(s, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.externalId') END AS "externalId",
  CASE WHEN json_type(s, '$.voidReason') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voidReason') END AS "voidReason",
  try_strptime(left(CASE WHEN json_type(s, '$.voidDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voidDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "voidDate",
  CASE WHEN json_type(s, '$.fulfillmentStatus') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.fulfillmentStatus') END AS "fulfillmentStatus",
  CASE WHEN json_type(s, '$.optionGroupPricingMode') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.optionGroupPricingMode') END AS "optionGroupPricingMode",
  CASE WHEN json_type(s, '$.salesCategory') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.salesCategory') END AS "salesCategory",
  CASE WHEN json_type(s, '$.selectionType') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.selectionType') END AS "selectionType",
  TRY_CAST(CASE WHEN json_type(s, '$.price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.price') END AS DECIMAL(18,2)) AS "price",
  TRY_CAST(CASE WHEN json_type(s, '$.voided') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voided') END AS BOOLEAN) AS "voided",
  CASE WHEN json_type(s, '$.storedValueTransactionId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.storedValueTransactionId') END AS "storedValueTransactionId",
  CASE WHEN json_type(s, '$.unitOfMeasure') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.unitOfMeasure') END AS "unitOfMeasure",
  CASE WHEN json_type(s, '$.refundDetails') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.refundDetails') END AS "refundDetails",
  CASE WHEN json_type(s, '$.giftCard') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.giftCard') END AS "giftCard",
  TRY_CAST(CASE WHEN json_type(s, '$.tax') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.tax') END AS DECIMAL(18,2)) AS "tax",
  try_strptime(left(CASE WHEN json_type(s, '$.modifiedDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.modifiedDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "modifiedDate",
  TRY_CAST(CASE WHEN json_type(s, '$.deferred') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.deferred') END AS BOOLEAN) AS "deferred",
  TRY_CAST(CASE WHEN json_type(s, '$.preDiscountPrice') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.preDiscountPrice') END AS DECIMAL(18,2)) AS "preDiscountPrice",
  CASE WHEN json_type(s, '$.optionGroup') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.optionGroup') END AS "optionGroup",
  CASE WHEN json_type(s, '$.displayName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.displayName') END AS "displayName",
  TRY_CAST(CASE WHEN json_type(s, '$.seatNumber') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.seatNumber') END AS INT) AS "seatNumber",
  CASE WHEN json_type(s, '$.giftCardSelectionInfo') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.giftCardSelectionInfo') END AS "giftCardSelectionInfo",
  CASE WHEN json_type(s, '$.splitOrigin') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.splitOrigin') END AS "splitOrigin",
  CASE WHEN json_type(s, '$.taxInclusion') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.taxInclusion') END AS "taxInclusion",
  TRY_CAST(CASE WHEN json_type(s, '$.quantity') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.quantity') END AS DECIMAL(12,3)) AS "quantity",
  TRY_CAST(CASE WHEN json_type(s, '$.receiptLinePrice') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.receiptLinePrice') END AS DECIMAL(18,2)) AS "receiptLinePrice",
  CASE WHEN json_type(s, '$.diningOption') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.diningOption') END AS "diningOption",
  CASE WHEN regexp_full_match(CASE WHEN json_type(s, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voidBusinessDate') END, '[0-9]{8}') THEN CAST(try_strptime(CASE WHEN json_type(s, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voidBusinessDate') END, '%Y%m%d') AS DATE) ELSE TRY_CAST(left(CASE WHEN json_type(s, '$.voidBusinessDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.voidBusinessDate') END, 10) AS DATE) END AS "voidBusinessDate",
  try_strptime(left(CASE WHEN json_type(s, '$.createdDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.createdDate') END, 19), '%Y-%m-%dT%H:%M:%S') AS "createdDate",
  CASE WHEN json_type(s, '$.preModifier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.preModifier') END AS "preModifier",
  CASE WHEN json_type(s, '$.fulfillment') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.fulfillment') END AS "fulfillment",
  CASE WHEN json_type(s, '$.salesCategory') = 'OBJECT' THEN CASE WHEN json_type(s, '$.salesCategory.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.salesCategory.guid') END END AS "salesCategoryId",
  CASE WHEN json_type(s, '$.itemGroup') = 'OBJECT' THEN CASE WHEN json_type(s, '$.itemGroup.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.itemGroup.guid') END END AS "itemGroupId",
  CASE WHEN json_type(s, '$.item') = 'OBJECT' THEN CASE WHEN json_type(s, '$.item.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.item.guid') END END AS "itemId",
  CASE WHEN json_type(s, '$.diningOption') = 'OBJECT' THEN CASE WHEN json_type(s, '$.diningOption.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.diningOption.guid') END END AS "diningOptionId",
  CASE WHEN json_exists(s, '$.order_id') THEN CASE WHEN json_type(s, '$.order_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.order_id') END ELSE order_guid END AS order_id,
  CASE WHEN json_exists(s, '$.check_id') THEN CASE WHEN json_type(s, '$.check_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(s, '$.check_id') END ELSE check_guid END AS check_id,
  extract_date
FROM sels
