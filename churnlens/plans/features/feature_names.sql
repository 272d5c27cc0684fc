-- The 18 features in the model's order; the first 15 are numeric.
SELECT ['age', 'listen_days_7d', 'listen_days_14d', 'listen_days_30d', 'num_25_30d', 'num_50_30d',
        'num_100_30d', 'total_secs_30d', 'completion_ratio_30d', 'engagement_drop_ratio',
        'days_since_last_listen', 'transaction_count', 'service_months', 'latest_is_auto_renew',
        'had_cancel', 'city', 'gender', 'dominant_payment_method']
