-- The exact figures that the summaries of each version's trailing 30 days estimate.
WITH judged AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM {{judged_predictions}}),
days AS (SELECT DISTINCT model_version, day AS prediction_date FROM judged),
grouped AS (
    SELECT judged.*, days AS grp
    FROM judged JOIN days USING (model_version) WHERE prediction_date - day BETWEEN 0 AND 29)
SELECT grp.*, predictions, churners, auc FROM {{quality_by_group}}
