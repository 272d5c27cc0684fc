-- The billing rows with real dates, null where the YYYYMMDD value names no day.
SELECT * REPLACE (
    CASE WHEN transaction_date BETWEEN 10000101 AND 99991231
         THEN try_strptime(transaction_date::VARCHAR, '%Y%m%d')::DATE END AS transaction_date,
    CASE WHEN membership_expire_date BETWEEN 10000101 AND 99991231
         THEN try_strptime(membership_expire_date::VARCHAR, '%Y%m%d')::DATE
    END AS membership_expire_date)
FROM billing_transactions
