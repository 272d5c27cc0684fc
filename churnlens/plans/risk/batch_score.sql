WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {{build_feature_snapshot}}),
model_input AS (
    SELECT row_no AS msno,
           [age, listen_days_7d, listen_days_14d, listen_days_30d, num_25_30d, num_50_30d,
            num_100_30d, total_secs_30d, completion_ratio_30d, engagement_drop_ratio,
            days_since_last_listen, transaction_count, service_months, latest_is_auto_renew,
            had_cancel] AS numbers,
           list_resize([]::VARCHAR[], 15) || [city, gender, dominant_payment_method] AS categories
    FROM numbered)
SELECT numbered.msno, is_churn, snapshot_date, churn_probability, risk_band, model_version
FROM numbered JOIN {{version_scores}} AS scores ON scores.msno = row_no WHERE is_production
