SELECT msno,
       count(billed) AS transaction_rows,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count(*) - count(billed) AS log_rows, min(date) AS first_log_date, max(date) AS last_log_date
FROM (SELECT *, true AS billed FROM {{dated_billing}} UNION ALL BY NAME FROM {{dated_logs}})
WHERE msno IS NOT NULL GROUP BY msno
