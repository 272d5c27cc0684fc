WITH offline AS (
    SELECT msno, max(snapshot_date) AS offline_date FROM feature_snapshots GROUP BY msno)
SELECT msno, offline_date, snapshot_date AS online_date,
       CASE WHEN bad_fields IS NULL THEN 'missing'
            WHEN offline_date IS NULL THEN 'orphan'
            WHEN online_date IS NULL THEN 'undated'
            WHEN online_date < offline_date THEN 'stale'
            WHEN online_date > offline_date THEN 'ahead'
            ELSE 'current' END AS status,
       (offline_date - online_date)::INT AS lag_days
FROM offline FULL JOIN {{decoded_lists}} USING (msno)
