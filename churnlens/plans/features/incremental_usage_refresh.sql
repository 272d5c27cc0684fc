WITH seen_logs AS (
    SELECT *, DATE '2024-04-07' AS snapshot_date
    FROM (FROM {{dated_logs}} UNION ALL BY NAME FROM {{csv_typed_scan}}))
SELECT * EXCLUDE (snapshot_date) FROM {{usage_by_date}}
