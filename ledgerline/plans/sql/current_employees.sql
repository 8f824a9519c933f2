-- Current roster: newest version of each landed employee and its number of distinct jobs.
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY modifiedDate DESC NULLS LAST, "employee_id" DESC NULLS LAST, "entityType" DESC NULLS LAST, "externalId" DESC NULLS LAST, "v2EmployeeGuid" DESC NULLS LAST, "lastName" DESC NULLS LAST, "phoneNumberCountryCode" DESC NULLS LAST, "firstName" DESC NULLS LAST, "chosenName" DESC NULLS LAST, "createdDate" DESC NULLS LAST, "phoneNumber" DESC NULLS LAST, "deleted" DESC NULLS LAST, "deletedDate" DESC NULLS LAST, "modifiedDate" DESC NULLS LAST, "externalEmployeeId" DESC NULLS LAST, "email" DESC NULLS LAST, "restaurant_external_id" DESC NULLS LAST, "restaurant_name" DESC NULLS LAST, "restaurant_address" DESC NULLS LAST, "extract_date" DESC NULLS LAST) AS version_rank
    FROM ({flatten_employees}) WHERE employee_id IS NOT NULL
  ) WHERE version_rank = 1
),
j AS (SELECT employee_id, count(DISTINCT job_id) AS jobs FROM ({employee_job_bridge}) GROUP BY employee_id)
SELECT e.employee_id, e.firstName AS first_name, e.lastName AS last_name, e.restaurant_external_id AS business_id,
       e.deleted, e.modifiedDate AS modified, coalesce(j.jobs, 0) AS jobs
FROM e LEFT JOIN j ON j.employee_id = e.employee_id
