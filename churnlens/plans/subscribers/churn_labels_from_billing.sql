WITH billed AS (
    SELECT msno, transaction_date AS day, membership_expire_date AS expiry,
           coalesce(is_cancel, 0) <> 0 AS cancels
    FROM {{dated_billing}}
    WHERE msno IS NOT NULL AND day IS NOT NULL AND expiry IS NOT NULL),
month_ends AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INT)) AS snapshot_date
    FROM range(13) months(n)),
due AS (
    SELECT msno, snapshot_date,
           first(expiry ORDER BY day DESC, cancels DESC, expiry DESC) AS expiry_date
    FROM billed JOIN month_ends ON day <= snapshot_date
    GROUP BY msno, snapshot_date
    HAVING expiry_date BETWEEN snapshot_date + 1 AND last_day(snapshot_date + 1))
SELECT due.*, min(day) AS renewal_date, (renewal_date IS NULL)::INT AS is_churn
FROM due LEFT JOIN billed
    ON billed.msno = due.msno AND NOT cancels AND expiry > expiry_date
    AND day > snapshot_date AND day <= expiry_date + 30
GROUP BY due.msno, snapshot_date, expiry_date
