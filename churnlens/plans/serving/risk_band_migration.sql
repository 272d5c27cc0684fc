WITH bands AS (
    SELECT msno, snapshot_date,
           CASE WHEN churn_probability <= 0.4 THEN 'low' WHEN churn_probability <= 0.7 THEN 'medium'
                ELSE 'high' END AS to_band
    FROM prediction_log
    WHERE churn_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY msno, snapshot_date ORDER BY created_at DESC, prediction_id DESC) = 1),
moves AS (
    SELECT *, lag(to_band, 1, 'new') OVER (PARTITION BY msno ORDER BY snapshot_date) AS from_band
    FROM bands)
SELECT snapshot_date, from_band, to_band, count(*) AS user_count,
       user_count / sum(user_count) OVER (PARTITION BY snapshot_date, from_band) AS share
FROM moves GROUP BY 1, 2, 3
