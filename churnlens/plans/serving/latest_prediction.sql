SELECT msno, prediction_id, created_at, churn_probability, churn_label, model_version,
       lag(churn_probability) OVER in_order AS previous_probability,
       row_number() OVER in_order AS prediction_count
FROM prediction_log
WINDOW in_order AS (PARTITION BY msno ORDER BY created_at, prediction_id)
QUALIFY lead(prediction_id) OVER in_order IS NULL
