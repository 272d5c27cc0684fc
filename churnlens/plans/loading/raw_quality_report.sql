WITH counted AS (
    SELECT 'train_label' AS table_name, count(*) AS total, count(*) - count(msno) AS null_msno,
           count(*) - count(DISTINCT train_label) AS repeated_row,
           count(*) FILTER ((is_churn IN (0, 1)) IS NOT TRUE) AS bad_label,
           count(*) FILTER (msno IN (SELECT msno FROM train_label WHERE is_churn = 0)
                            AND msno IN (SELECT msno FROM train_label WHERE is_churn = 1))
               AS conflicting_label
    FROM train_label
    UNION ALL BY NAME
    SELECT 'members' AS table_name, count(*) AS total, count(*) - count(msno) AS null_msno,
           count(*) - count(DISTINCT members) AS repeated_row,
           count(*) - count(try_strptime(registration_init_time::VARCHAR, '%Y%m%d'))
               FILTER (registration_init_time BETWEEN 10000101 AND 99991231) AS bad_date,
           count(*) FILTER ((bd BETWEEN 10 AND 100) IS NOT TRUE) AS bad_age,
           count(*) FILTER ((lower(gender) IN ('male', 'female')) IS NOT TRUE) AS bad_gender
    FROM members
    UNION ALL BY NAME
    SELECT 'billing_transactions' AS table_name, count(*) AS total,
           count(*) - count(msno) AS null_msno,
           count(*) - (SELECT count(DISTINCT b) FROM billing_transactions AS b) AS repeated_row,
           count(*) FILTER (transaction_date IS NULL OR membership_expire_date IS NULL) AS bad_date,
           count(*) FILTER (membership_expire_date < transaction_date) AS expiry_before_transaction
    FROM {{dated_billing}}
    UNION ALL BY NAME
    SELECT 'user_logs' AS table_name, count(*) AS total, count(*) - count(msno) AS null_msno,
           count(*) - (SELECT count(DISTINCT user_logs) FROM user_logs) AS repeated_row,
           count(*) - count(date) AS bad_date,
           count(*) FILTER (date > '2024-03-31') AS future_date,
           count(*) FILTER (total_secs < 0 OR total_secs > 86400) AS bad_seconds
    FROM {{dated_logs}})
SELECT table_name, name AS issue, value AS row_count, value / greatest(total, 1) AS share
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total)))
