SELECT risk_rank, msno, risk_band, risk_band_label,
       round_even(churn_probability, 4) AS churn_probability,
       CASE WHEN city IN ('unknown', '') THEN 'Not known' ELSE city END AS city,
       CASE lower(regexp_replace(gender, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
            WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female'
            WHEN 'unknown' THEN 'Not known' WHEN '' THEN 'Not known' ELSE gender END AS gender,
       listen_days_30d, round_even(engagement_drop_ratio, 4) AS engagement_drop_ratio,
       transaction_count, round_even(service_months, 2) AS service_months, had_cancel
FROM {{scoring_frame}} JOIN {{ranked_risk_scores}} USING (msno) WHERE risk_rank <= 15
