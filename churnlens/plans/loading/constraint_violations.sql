WITH nulls AS (
    SELECT 'members' AS table_name, count(*) - count(msno) AS msno FROM members
    UNION ALL BY NAME
    SELECT 'feature_snapshots' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (source_pipeline)))
    FROM feature_snapshots
    UNION ALL BY NAME
    SELECT 'prediction_log' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (request_source)))
    FROM prediction_log
    UNION ALL BY NAME
    SELECT 'label_feedback' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (prediction_id)))
    FROM label_feedback
    UNION ALL BY NAME
    SELECT 'monitoring_log' AS table_name,
           count(*) - count(COLUMNS(* EXCLUDE (metric_value, threshold, notes)))
    FROM monitoring_log),
repeats AS (
    SELECT 'members' AS table_name, 'msno' AS column_name,
           count(msno) - count(DISTINCT msno) AS violations FROM members
    UNION ALL SELECT 'feature_snapshots', 'snapshot_id',
                     count(snapshot_id) - count(DISTINCT snapshot_id) FROM feature_snapshots
    UNION ALL SELECT 'feature_snapshots', 'msno,snapshot_date',
                     count(*) - count(DISTINCT (msno, snapshot_date))
              FROM feature_snapshots WHERE msno IS NOT NULL AND snapshot_date IS NOT NULL
    UNION ALL SELECT 'prediction_log', 'prediction_id',
                     count(prediction_id) - count(DISTINCT prediction_id) FROM prediction_log
    UNION ALL SELECT 'label_feedback', 'feedback_id',
                     count(feedback_id) - count(DISTINCT feedback_id) FROM label_feedback
    UNION ALL SELECT 'monitoring_log', 'monitor_id',
                     count(monitor_id) - count(DISTINCT monitor_id) FROM monitoring_log),
too_long AS (
    SELECT 'members' AS table_name, count(*) FILTER (length(msno) > 255) AS msno,
           count(*) FILTER (length(gender) > 20) AS gender FROM members
    UNION ALL BY NAME
    SELECT 'train_label' AS table_name, count(*) FILTER (length(msno) > 255) AS msno
    FROM train_label
    UNION ALL BY NAME
    SELECT 'billing_transactions' AS table_name, count(*) FILTER (length(msno) > 255) AS msno
    FROM billing_transactions
    UNION ALL BY NAME
    SELECT 'user_logs' AS table_name, count(*) FILTER (length(msno) > 255) AS msno FROM user_logs
    UNION ALL BY NAME
    SELECT 'feature_snapshots' AS table_name, count(*) FILTER (length(msno) > 255) AS msno,
           count(*) FILTER (length(source_pipeline) > 128) AS source_pipeline FROM feature_snapshots
    UNION ALL BY NAME
    SELECT 'prediction_log' AS table_name, count(*) FILTER (length(msno) > 255) AS msno,
           count(*) FILTER (length(model_version) > 128) AS model_version,
           count(*) FILTER (length(request_source) > 128) AS request_source FROM prediction_log
    UNION ALL BY NAME
    SELECT 'label_feedback' AS table_name, count(*) FILTER (length(msno) > 255) AS msno
    FROM label_feedback
    UNION ALL BY NAME
    SELECT 'monitoring_log' AS table_name,
           count(*) FILTER (length(metric_name) > 128) AS metric_name
    FROM monitoring_log)
SELECT table_name, 'not_null' AS rule, name AS column_name, value AS violations
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)))
UNION ALL SELECT table_name, 'unique', column_name, violations FROM repeats
UNION ALL
SELECT table_name, 'max_length', name, value
FROM (UNPIVOT too_long ON COLUMNS(* EXCLUDE (table_name)))
UNION ALL
SELECT 'label_feedback', 'foreign_key', 'prediction_id', count(prediction_id)
FROM label_feedback ANTI JOIN prediction_log USING (prediction_id)
