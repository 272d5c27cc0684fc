WITH seen_logs AS (SELECT *, DATE '2024-03-31' AS snapshot_date FROM {{dated_logs}})
SELECT * EXCLUDE (snapshot_date) FROM {{usage_by_date}}
