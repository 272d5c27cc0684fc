WITH periods AS (
    SELECT *, max(membership_expire_date) OVER (
        PARTITION BY msno ORDER BY transaction_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS paid_until
    FROM {{dated_billing}}
    WHERE msno IS NOT NULL AND coalesce(is_cancel, 0) = 0 AND transaction_date <= '2024-03-31'
          AND membership_expire_date >= transaction_date),
placed AS (
    SELECT *,
           max(transaction_date) FILTER (paid_until IS NULL OR transaction_date - paid_until > 30)
              OVER (PARTITION BY msno ORDER BY transaction_date) AS start_date
    FROM periods)
SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY start_date)::INT AS spell_no, start_date,
       max(membership_expire_date) AS end_date, count(*) AS period_count,
       DATE '2024-03-31' - end_date > 30 AS lapsed
FROM placed GROUP BY msno, start_date
