-- Current live time entries.
SELECT * FROM ({latest_time_entries}) WHERE deleted = false
