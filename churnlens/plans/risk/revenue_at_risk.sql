WITH payments AS (
    SELECT msno, 30 * actual_amount_paid / payment_plan_days AS monthly_value
    FROM {{dated_billing}}
    WHERE coalesce(is_cancel, 0) = 0 AND transaction_date <= '2024-03-31'
          AND payment_plan_days > 0 AND actual_amount_paid > 0
    QUALIFY row_number() OVER (
        PARTITION BY msno ORDER BY transaction_date DESC, monthly_value DESC) = 1)
SELECT risk_band, count(scores.msno) AS user_count, count(monthly_value) AS paying_users,
       coalesce(sum(monthly_value), 0) AS monthly_revenue,
       coalesce(sum(monthly_value * churn_probability), 0) AS expected_loss
FROM {{band_labels}}
LEFT JOIN {{ranked_risk_scores}} AS scores USING (risk_band)
LEFT JOIN payments ON payments.msno = scores.msno
GROUP BY risk_band
