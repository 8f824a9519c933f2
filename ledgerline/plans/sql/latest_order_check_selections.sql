-- Current version of each selection_id in order_check_selections: greatest modifiedDate, then the greatest whole row.
SELECT "selection_id", "entityType", "externalId", "voidReason", "voidDate", "fulfillmentStatus", "optionGroupPricingMode", "salesCategory", "selectionType", "price", "voided", "storedValueTransactionId", "unitOfMeasure", "refundDetails", "giftCard", "tax", "modifiedDate", "deferred", "preDiscountPrice", "optionGroup", "displayName", "seatNumber", "giftCardSelectionInfo", "splitOrigin", "taxInclusion", "quantity", "receiptLinePrice", "diningOption", "voidBusinessDate", "createdDate", "preModifier", "fulfillment", "salesCategoryId", "itemGroupId", "itemId", "diningOptionId", "order_id", "check_id" FROM (
  SELECT "selection_id", "entityType", "externalId", "voidReason", "voidDate", "fulfillmentStatus", "optionGroupPricingMode", "salesCategory", "selectionType", "price", "voided", "storedValueTransactionId", "unitOfMeasure", "refundDetails", "giftCard", "tax", "modifiedDate", "deferred", "preDiscountPrice", "optionGroup", "displayName", "seatNumber", "giftCardSelectionInfo", "splitOrigin", "taxInclusion", "quantity", "receiptLinePrice", "diningOption", "voidBusinessDate", "createdDate", "preModifier", "fulfillment", "salesCategoryId", "itemGroupId", "itemId", "diningOptionId", "order_id", "check_id", row_number() OVER (PARTITION BY selection_id ORDER BY modifiedDate DESC NULLS LAST, "selection_id" DESC NULLS LAST, "entityType" DESC NULLS LAST, "externalId" DESC NULLS LAST, "voidReason" DESC NULLS LAST, "voidDate" DESC NULLS LAST, "fulfillmentStatus" DESC NULLS LAST, "optionGroupPricingMode" DESC NULLS LAST, "salesCategory" DESC NULLS LAST, "selectionType" DESC NULLS LAST, "price" DESC NULLS LAST, "voided" DESC NULLS LAST, "storedValueTransactionId" DESC NULLS LAST, "unitOfMeasure" DESC NULLS LAST, "refundDetails" DESC NULLS LAST, "giftCard" DESC NULLS LAST, "tax" DESC NULLS LAST, "modifiedDate" DESC NULLS LAST, "deferred" DESC NULLS LAST, "preDiscountPrice" DESC NULLS LAST, "optionGroup" DESC NULLS LAST, "displayName" DESC NULLS LAST, "seatNumber" DESC NULLS LAST, "giftCardSelectionInfo" DESC NULLS LAST, "splitOrigin" DESC NULLS LAST, "taxInclusion" DESC NULLS LAST, "quantity" DESC NULLS LAST, "receiptLinePrice" DESC NULLS LAST, "diningOption" DESC NULLS LAST, "voidBusinessDate" DESC NULLS LAST, "createdDate" DESC NULLS LAST, "preModifier" DESC NULLS LAST, "fulfillment" DESC NULLS LAST, "salesCategoryId" DESC NULLS LAST, "itemGroupId" DESC NULLS LAST, "itemId" DESC NULLS LAST, "diningOptionId" DESC NULLS LAST, "order_id" DESC NULLS LAST, "check_id" DESC NULLS LAST) AS version_rank
  FROM order_check_selections WHERE selection_id IS NOT NULL
) WHERE version_rank = 1
