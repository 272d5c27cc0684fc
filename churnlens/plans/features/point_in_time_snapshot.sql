WITH as_of AS (SELECT DATE '2024-02-29'),
earlier_billing AS (
    SELECT * REPLACE (strftime(transaction_date, '%Y%m%d')::INT AS transaction_date,
                      strftime(membership_expire_date, '%Y%m%d')::INT AS membership_expire_date)
    FROM (FROM {{dated_billing}} WHERE transaction_date <= (FROM as_of))),
earlier_logs AS (
    SELECT * REPLACE (strftime(date, '%Y%m%d')::INT AS date)
    FROM (FROM {{dated_logs}} WHERE date <= (FROM as_of)))
FROM (
    WITH billing_transactions AS (FROM earlier_billing), user_logs AS (FROM earlier_logs)
    FROM {{snapshot_as_of}})
