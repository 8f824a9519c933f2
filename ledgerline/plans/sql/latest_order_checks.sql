-- Current version of each check_id in order_checks: greatest modifiedDate, then the greatest whole row.
SELECT "check_id", "entityType", "externalId", "displayNumber", "voidDate", "duration", "openedBy", "paidDate", "appliedLoyaltyInfo", "voided", "paymentStatus", "amount", "tabName", "taxExempt", "taxExemptionAccount", "openedDate", "totalAmount", "voidBusinessDate", "createdDate", "deleted", "closedDate", "deletedDate", "modifiedDate", "taxAmount", "customer", "order_id" FROM (
  SELECT "check_id", "entityType", "externalId", "displayNumber", "voidDate", "duration", "openedBy", "paidDate", "appliedLoyaltyInfo", "voided", "paymentStatus", "amount", "tabName", "taxExempt", "taxExemptionAccount", "openedDate", "totalAmount", "voidBusinessDate", "createdDate", "deleted", "closedDate", "deletedDate", "modifiedDate", "taxAmount", "customer", "order_id", row_number() OVER (PARTITION BY check_id ORDER BY modifiedDate DESC NULLS LAST, "check_id" DESC NULLS LAST, "entityType" DESC NULLS LAST, "externalId" DESC NULLS LAST, "displayNumber" DESC NULLS LAST, "voidDate" DESC NULLS LAST, "duration" DESC NULLS LAST, "openedBy" DESC NULLS LAST, "paidDate" DESC NULLS LAST, "appliedLoyaltyInfo" DESC NULLS LAST, "voided" DESC NULLS LAST, "paymentStatus" DESC NULLS LAST, "amount" DESC NULLS LAST, "tabName" DESC NULLS LAST, "taxExempt" DESC NULLS LAST, "taxExemptionAccount" DESC NULLS LAST, "openedDate" DESC NULLS LAST, "totalAmount" DESC NULLS LAST, "voidBusinessDate" DESC NULLS LAST, "createdDate" DESC NULLS LAST, "deleted" DESC NULLS LAST, "closedDate" DESC NULLS LAST, "deletedDate" DESC NULLS LAST, "modifiedDate" DESC NULLS LAST, "taxAmount" DESC NULLS LAST, "customer" DESC NULLS LAST, "order_id" DESC NULLS LAST) AS version_rank
  FROM order_checks WHERE check_id IS NOT NULL
) WHERE version_rank = 1
