WITH remaining AS (FROM prediction_log WHERE created_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00')
SELECT 'prediction_log' AS table_name, prediction_id AS row_id, msno, prediction_id,
       false AS link_cleared
FROM remaining
UNION ALL
SELECT 'label_feedback', feedback_id, f.msno, remaining.prediction_id,
       f.prediction_id IS NOT NULL AND remaining.prediction_id IS NULL
FROM label_feedback AS f LEFT JOIN remaining ON remaining.prediction_id = f.prediction_id
