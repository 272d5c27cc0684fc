SELECT 'log' AS origin, prediction_id AS origin_id, * FROM prediction_log
UNION ALL
SELECT 'request', request_id,
       (SELECT coalesce(max(prediction_id), 0) FROM prediction_log)
           + row_number() OVER (ORDER BY request_id),
       request.msno, coalesce(snapshot_date, (request.requested_at AT TIME ZONE 'UTC')::DATE),
       churn_probability, churn_prediction::SMALLINT, model_version::VARCHAR, request_source,
       request.requested_at
FROM {{request_statuses}} AS request JOIN {{predict_by_key}} USING (request_id)
WHERE request.status = 200
