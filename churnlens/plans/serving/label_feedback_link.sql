WITH resolved AS (
    SELECT f.* REPLACE (coalesce(linked.prediction_id, p.prediction_id) AS prediction_id),
           CASE WHEN linked.prediction_id IS NOT NULL THEN 'linked'
                WHEN p.prediction_id IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS link_status
    FROM label_feedback AS f
    LEFT JOIN prediction_log AS linked ON linked.prediction_id = f.prediction_id
    LEFT JOIN prediction_log AS p
        ON p.msno = f.msno AND p.snapshot_date = f.snapshot_date AND p.created_at <= f.created_at
    QUALIFY row_number() OVER (
        PARTITION BY feedback_id ORDER BY p.created_at DESC, p.prediction_id DESC) = 1)
SELECT feedback_id, resolved.msno, actual_churn, link_status, prediction_id, churn_probability,
       model_version, (feedback_date - (p.created_at AT TIME ZONE 'UTC')::DATE)::INT AS delay_days
FROM resolved LEFT JOIN prediction_log AS p USING (prediction_id)
