-- The valid predictions whose last linked feedback is 0 or 1, with that outcome and their loss.
WITH outcomes AS (
    SELECT prediction_id, arg_max(actual_churn, feedback_id) AS outcome
    FROM label_feedback GROUP BY prediction_id)
SELECT *, -ln(greatest(if(outcome = 1, churn_probability, 1 - churn_probability), 1e-15)) AS loss
FROM prediction_log JOIN outcomes USING (prediction_id)
WHERE outcome IN (0, 1) AND churn_probability BETWEEN 0 AND 1
