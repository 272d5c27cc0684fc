WITH ranked AS (
    SELECT *, count(*) OVER whole AS total, sum(outcome) OVER whole AS all_churners,
           row_number() OVER (whole ORDER BY churn_probability DESC, prediction_id) AS place
    FROM {{judged_predictions}} WINDOW whole AS (PARTITION BY model_version))
SELECT model_version, (10 * (place - 1) // total + 1)::INT AS decile, count(*) AS predictions,
       count(*) FILTER (outcome = 1) AS churners, min(churn_probability) AS min_probability,
       churners / predictions / nullif(all_churners / total, 0) AS lift,
       sum(churners) OVER (PARTITION BY model_version ORDER BY decile) / nullif(all_churners, 0)
           AS cumulative_gain
FROM ranked GROUP BY model_version, decile, total, all_churners
