-- Staff time entry ids that are NULL or shared by different rows.
SELECT staff_time_entry_id, count(*) AS distinct_rows FROM ({staff_time_entry}) GROUP BY staff_time_entry_id
HAVING staff_time_entry_id IS NULL OR count(*) > 1
