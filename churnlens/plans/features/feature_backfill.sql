WITH dates AS (SELECT [DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31']),
seen_logs AS (
    FROM (SELECT *, unnest((FROM dates)) AS snapshot_date FROM {{dated_logs}})
    WHERE date <= snapshot_date),
seen_billing AS (
    FROM (SELECT *, unnest((FROM dates)) AS snapshot_date FROM {{dated_billing}})
    WHERE transaction_date <= snapshot_date),
wanted AS (
    SELECT DISTINCT msno, unnest((FROM dates)) AS snapshot_date
    FROM train_label WHERE msno IS NOT NULL)
SELECT msno, snapshot_date,
       coalesce(COLUMNS('^(transaction_count|service_months|had_cancel)$'), 0),
       coalesce(dominant_payment_method, 'unknown') AS dominant_payment_method,
       coalesce(COLUMNS('latest_is_auto_renew|_[0-9]+d$|engagement_drop|days_since'), 0)
FROM wanted
LEFT JOIN {{billing_by_date}} USING (msno, snapshot_date)
LEFT JOIN {{usage_by_date}} USING (msno, snapshot_date)
