WITH expiries AS (
    SELECT msno,
           first(membership_expire_date
                 ORDER BY transaction_date DESC, coalesce(is_cancel, 0) <> 0 DESC,
                          membership_expire_date DESC) AS expires_on
    FROM {{dated_billing}}
    WHERE transaction_date <= '2024-03-31' AND membership_expire_date IS NOT NULL
    GROUP BY msno)
SELECT msno, churn_probability, risk_band, latest_is_auto_renew > 0 AS renews_automatically,
       expires_on, (expires_on - DATE '2024-03-31')::INT AS days_left
FROM {{scoring_frame}}
JOIN {{ranked_risk_scores}} USING (msno)
JOIN expiries USING (msno)
WHERE churn_probability > 0.4 AND expires_on BETWEEN '2024-03-31' AND '2024-04-30'
