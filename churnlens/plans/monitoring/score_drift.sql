WITH scores AS (FROM prediction_log WHERE churn_probability BETWEEN 0 AND 1),
dates AS (
    SELECT snapshot_date, count(*) AS predictions, avg(churn_probability) AS mean_probability,
           lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lag(count(*)) OVER (ORDER BY snapshot_date) AS previous_predictions
    FROM scores GROUP BY snapshot_date),
gaps AS (
    SELECT dates.*,
           count(*) FILTER (scores.snapshot_date = dates.snapshot_date) OVER so_far / predictions
           - count(*) FILTER (scores.snapshot_date = previous_date) OVER so_far
             / previous_predictions AS gap
    FROM dates JOIN scores ON scores.snapshot_date IN (dates.snapshot_date, previous_date)
    WINDOW so_far AS (PARTITION BY dates.snapshot_date ORDER BY churn_probability))
SELECT snapshot_date, predictions, mean_probability, previous_date, max(abs(gap)) AS ks_distance,
       (ks_distance > 0.1) IS TRUE AS drift_detected
FROM gaps GROUP BY 1, 2, 3, 4
