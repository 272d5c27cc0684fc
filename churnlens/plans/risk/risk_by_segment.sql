WITH memberships AS (
    SELECT churn_probability, risk_band, unnest(['gender', 'city', 'payment_method']) AS dimension,
           unnest([gender, city, dominant_payment_method]) AS stored
    FROM {{scoring_frame}} JOIN {{ranked_risk_scores}} USING (msno))
SELECT dimension, if(stored = '', 'unknown', stored) AS segment, count(*) AS user_count,
       sum(churn_probability) AS expected_churners,
       count(*) FILTER (risk_band = 'high') AS high_risk_users,
       round_even(10000 * high_risk_users / user_count, 0) / 100 AS high_risk_pct
FROM memberships GROUP BY 1, 2
