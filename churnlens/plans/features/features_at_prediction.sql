SELECT p.prediction_id, d.snapshot_id, d.snapshot_date AS available_date,
       ((p.created_at AT TIME ZONE 'UTC')::DATE - d.snapshot_date)::INT AS staleness_days,
       coalesce(d.snapshot_date = p.snapshot_date, false) AS matches_logged
FROM prediction_log AS p
LEFT JOIN feature_snapshots AS d ON d.msno = p.msno AND d.created_at <= p.created_at
QUALIFY row_number() OVER (PARTITION BY p.prediction_id ORDER BY d.snapshot_date DESC) = 1
