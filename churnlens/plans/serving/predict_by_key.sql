WITH listed AS (FROM {{decoded_lists}}),
model_input AS (FROM listed WHERE len(bad_fields) = 0),
records AS (SELECT * EXCLUDE (snapshot_date, bad_fields) FROM {{feature_columns}})
SELECT request_id, requested_at, msno, status, churn_probability,
       (churn_probability >= 0.5)::INT AS churn_prediction, model_version, records.* EXCLUDE (msno)
FROM {{request_statuses}}
LEFT JOIN (FROM {{version_scores}} WHERE is_production) USING (msno)
LEFT JOIN records USING (msno)
