SELECT (SELECT max(transaction_date) FROM {{dated_billing}}) AS max_transaction_date,
       (SELECT max(membership_expire_date) FROM {{dated_billing}}) AS max_expire_date,
       (SELECT max(date) FROM {{dated_logs}}) AS max_log_date,
       (SELECT max(day) FROM (
            SELECT unnest([transaction_date, membership_expire_date]) AS day FROM {{dated_billing}}
            UNION ALL SELECT date FROM {{dated_logs}})) AS reference_date
