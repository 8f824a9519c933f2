-- Current orders: the newest version per order_id over staged and landed rows.
WITH cand AS (
  SELECT "order_id", "entityType", "externalId", "revenueCenter", "displayNumber", "source", "voidDate", "paidDate", "voided", "estimatedFulfillmentDate", "requiredPrepTime", "openedDate", "deletedDate", "modifiedDate", "promisedDate", "createdInTestMode", "duration", "businessDate", "excessFood", "table", "approvalStatus", "deliveryInfo", "serviceArea", "curbsidePickupInfo", "numberOfGuests", "diningOption", "appliedPackagingInfo", "voidBusinessDate", "deleted", "createdDate", "closedDate", "channelGuid", "server_id", "restaurant_external_id", "restaurant_name", "restaurant_address", 1 AS landed FROM ({flatten_orders})
  UNION ALL
  SELECT "order_id", "entityType", "externalId", "revenueCenter", "displayNumber", "source", "voidDate", "paidDate", "voided", "estimatedFulfillmentDate", "requiredPrepTime", "openedDate", "deletedDate", "modifiedDate", "promisedDate", "createdInTestMode", "duration", "businessDate", "excessFood", "table", "approvalStatus", "deliveryInfo", "serviceArea", "curbsidePickupInfo", "numberOfGuests", "diningOption", "appliedPackagingInfo", "voidBusinessDate", "deleted", "createdDate", "closedDate", "channelGuid", "server_id", "restaurant_external_id", "restaurant_name", "restaurant_address", 0 AS landed FROM pos_orders
)
SELECT "order_id", "entityType", "externalId", "revenueCenter", "displayNumber", "source", "voidDate", "paidDate", "voided", "estimatedFulfillmentDate", "requiredPrepTime", "openedDate", "deletedDate", "modifiedDate", "promisedDate", "createdInTestMode", "duration", "businessDate", "excessFood", "table", "approvalStatus", "deliveryInfo", "serviceArea", "curbsidePickupInfo", "numberOfGuests", "diningOption", "appliedPackagingInfo", "voidBusinessDate", "deleted", "createdDate", "closedDate", "channelGuid", "server_id", "restaurant_external_id", "restaurant_name", "restaurant_address" FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modifiedDate DESC NULLS LAST, landed DESC, "order_id" DESC NULLS LAST, "entityType" DESC NULLS LAST, "externalId" DESC NULLS LAST, "revenueCenter" DESC NULLS LAST, "displayNumber" DESC NULLS LAST, "source" DESC NULLS LAST, "voidDate" DESC NULLS LAST, "paidDate" DESC NULLS LAST, "voided" DESC NULLS LAST, "estimatedFulfillmentDate" DESC NULLS LAST, "requiredPrepTime" DESC NULLS LAST, "openedDate" DESC NULLS LAST, "deletedDate" DESC NULLS LAST, "modifiedDate" DESC NULLS LAST, "promisedDate" DESC NULLS LAST, "createdInTestMode" DESC NULLS LAST, "duration" DESC NULLS LAST, "businessDate" DESC NULLS LAST, "excessFood" DESC NULLS LAST, "table" DESC NULLS LAST, "approvalStatus" DESC NULLS LAST, "deliveryInfo" DESC NULLS LAST, "serviceArea" DESC NULLS LAST, "curbsidePickupInfo" DESC NULLS LAST, "numberOfGuests" DESC NULLS LAST, "diningOption" DESC NULLS LAST, "appliedPackagingInfo" DESC NULLS LAST, "voidBusinessDate" DESC NULLS LAST, "deleted" DESC NULLS LAST, "createdDate" DESC NULLS LAST, "closedDate" DESC NULLS LAST, "channelGuid" DESC NULLS LAST, "server_id" DESC NULLS LAST, "restaurant_external_id" DESC NULLS LAST, "restaurant_name" DESC NULLS LAST, "restaurant_address" DESC NULLS LAST) AS version_rank
  FROM cand WHERE order_id IS NOT NULL
) WHERE version_rank = 1
