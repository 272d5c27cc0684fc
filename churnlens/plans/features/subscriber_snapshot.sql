-- The snapshot with one row per subscriber, and its features in the model's order.
SELECT msno, snapshot_date, age, listen_days_7d, listen_days_14d, listen_days_30d, num_25_30d,
       num_50_30d, num_100_30d, total_secs_30d, completion_ratio_30d, engagement_drop_ratio,
       days_since_last_listen, transaction_count, service_months, latest_is_auto_renew, had_cancel,
       city, gender, dominant_payment_method
FROM {{build_feature_snapshot}}
WHERE msno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY age DESC, city DESC, gender DESC) = 1
