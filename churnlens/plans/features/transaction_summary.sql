SELECT msno, count(*) AS transaction_count, min(transaction_date) AS first_transaction_date,
       max(membership_expire_date) AS latest_expire_date, max(coalesce(is_cancel, 0)) AS had_cancel
FROM {{dated_billing}} WHERE msno IS NOT NULL GROUP BY msno
