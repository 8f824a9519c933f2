-- Current time entries: the newest version per id; entries whose newest version is deleted are removed.
WITH cand AS (
  SELECT "time_entry_id", "entityType", "externalId", "nonCashSales", "outDate", "overtimeHours", "breaks", "shiftReference", "nonCashGratuityServiceCharges", "inDate", "regularHours", "tipsWithheld", "businessDate", "cashGratuityServiceCharges", "createdDate", "deleted", "deletedDate", "cashSales", "hourlyWage", "nonCashTips", "modifiedDate", "declaredCashTips", "autoClockedOut", "employee_id", "job_id", "restaurant_external_id", "restaurant_name", "restaurant_address", 1 AS landed FROM ({flatten_time_entries})
  UNION ALL
  SELECT "time_entry_id", "entityType", "externalId", "nonCashSales", "outDate", "overtimeHours", "breaks", "shiftReference", "nonCashGratuityServiceCharges", "inDate", "regularHours", "tipsWithheld", "businessDate", "cashGratuityServiceCharges", "createdDate", "deleted", "deletedDate", "cashSales", "hourlyWage", "nonCashTips", "modifiedDate", "declaredCashTips", "autoClockedOut", "employee_id", "job_id", "restaurant_external_id", "restaurant_name", "restaurant_address", 0 AS landed FROM time_entries
)
SELECT "time_entry_id", "entityType", "externalId", "nonCashSales", "outDate", "overtimeHours", "breaks", "shiftReference", "nonCashGratuityServiceCharges", "inDate", "regularHours", "tipsWithheld", "businessDate", "cashGratuityServiceCharges", "createdDate", "deleted", "deletedDate", "cashSales", "hourlyWage", "nonCashTips", "modifiedDate", "declaredCashTips", "autoClockedOut", "employee_id", "job_id", "restaurant_external_id", "restaurant_name", "restaurant_address" FROM (
  SELECT *, row_number() OVER (PARTITION BY time_entry_id ORDER BY modifiedDate DESC NULLS LAST, landed DESC, "time_entry_id" DESC NULLS LAST, "entityType" DESC NULLS LAST, "externalId" DESC NULLS LAST, "nonCashSales" DESC NULLS LAST, "outDate" DESC NULLS LAST, "overtimeHours" DESC NULLS LAST, "breaks" DESC NULLS LAST, "shiftReference" DESC NULLS LAST, "nonCashGratuityServiceCharges" DESC NULLS LAST, "inDate" DESC NULLS LAST, "regularHours" DESC NULLS LAST, "tipsWithheld" DESC NULLS LAST, "businessDate" DESC NULLS LAST, "cashGratuityServiceCharges" DESC NULLS LAST, "createdDate" DESC NULLS LAST, "deleted" DESC NULLS LAST, "deletedDate" DESC NULLS LAST, "cashSales" DESC NULLS LAST, "hourlyWage" DESC NULLS LAST, "nonCashTips" DESC NULLS LAST, "modifiedDate" DESC NULLS LAST, "declaredCashTips" DESC NULLS LAST, "autoClockedOut" DESC NULLS LAST, "employee_id" DESC NULLS LAST, "job_id" DESC NULLS LAST, "restaurant_external_id" DESC NULLS LAST, "restaurant_name" DESC NULLS LAST, "restaurant_address" DESC NULLS LAST) AS version_rank
  FROM cand WHERE time_entry_id IS NOT NULL
) WHERE version_rank = 1
  AND deleted IS NOT TRUE
