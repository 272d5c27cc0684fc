WITH tried AS (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {{judged_predictions}}),
flags AS (SELECT *, churn_probability >= threshold_pct / 100 AS flagged FROM tried)
SELECT model_version, threshold_pct,
       count(*) FILTER (flagged AND outcome = 1) AS true_positives,
       count(*) FILTER (flagged AND outcome = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND outcome = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND outcome = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM flags GROUP BY 1, 2
