WITH bins AS (
    SELECT model_version,
           len(list_filter(range(1, 10), lambda k: k / 10 <= churn_probability))::INT AS bin,
           count(*) AS predictions, count(*) FILTER (outcome = 1) AS churners,
           avg(churn_probability) AS mean_probability, churners / predictions AS churn_rate
    FROM {{judged_predictions}} GROUP BY 1, 2)
SELECT *, sum(predictions * abs(mean_probability - churn_rate)) OVER (PARTITION BY model_version)
          / sum(predictions) OVER (PARTITION BY model_version) AS calibration_error
FROM bins
