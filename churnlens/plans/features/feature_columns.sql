-- The lists numbers and categories of the enclosing statement's listed, as 18 feature columns.
SELECT * EXCLUDE (numbers, categories),
       numbers[1] AS age, numbers[2] AS listen_days_7d, numbers[3] AS listen_days_14d,
       numbers[4] AS listen_days_30d, numbers[5] AS num_25_30d, numbers[6] AS num_50_30d,
       numbers[7] AS num_100_30d, numbers[8] AS total_secs_30d, numbers[9] AS completion_ratio_30d,
       numbers[10] AS engagement_drop_ratio, numbers[11] AS days_since_last_listen,
       numbers[12] AS transaction_count, numbers[13] AS service_months,
       numbers[14] AS latest_is_auto_renew, numbers[15] AS had_cancel,
       categories[16] AS city, categories[17] AS gender, categories[18] AS dominant_payment_method
FROM listed
