WITH grouped AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS grp FROM {{judged_predictions}}),
metrics AS (
    SELECT grp AS monitor_date, unnest(['auc', 'log_loss']) AS metric_name,
           unnest([auc, log_loss]) AS metric_value, unnest([0.75, 0.45]::DOUBLE[]) AS threshold,
           unnest([(auc < 0.75) IS TRUE, log_loss > 0.45]) AS drift_detected
    FROM {{quality_by_group}})
SELECT *, false AS is_new FROM monitoring_log
UNION ALL
SELECT (SELECT coalesce(max(monitor_id), 0) FROM monitoring_log)
           + row_number() OVER (ORDER BY monitor_date, metric_name),
       *, NULL, TIMESTAMPTZ '2024-04-08 00:00:00+00', true
FROM metrics ANTI JOIN monitoring_log USING (monitor_date, metric_name)
