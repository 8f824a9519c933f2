-- One row per job reference of each accepted landed employee document.
WITH refs AS (
  SELECT CASE WHEN json_type(d.doc, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(d.doc, '$.guid') END AS employee_id, unnest(json_extract(d.doc, '$.jobReferences[*]')) AS r
  FROM ({landed_documents}) d
  WHERE d.feed = 'employees' AND json_type(d.doc, '$.jobReferences') = 'ARRAY'
)
SELECT employee_id, CASE WHEN json_type(r, '$.guid') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.guid') END AS job_id, CASE WHEN json_type(r, '$.externalId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.externalId') END AS external_id FROM refs
