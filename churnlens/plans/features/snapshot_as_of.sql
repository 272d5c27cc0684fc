-- The snapshot for the one snapshot_date of the enclosing statement's as_of.
WITH seen_logs AS (SELECT *, (FROM as_of) AS snapshot_date FROM {{dated_logs}}),
seen_billing AS (SELECT *, (FROM as_of) AS snapshot_date FROM {{dated_billing}})
SELECT labels.msno, is_churn,
       coalesce(city, 'unknown') AS city,
       coalesce(age, 0) AS age,
       coalesce(gender, 'unknown') AS gender,
       coalesce(COLUMNS('^(transaction_count|service_months|had_cancel)$'), 0),
       coalesce(dominant_payment_method, 'unknown') AS dominant_payment_method,
       coalesce(COLUMNS('latest_is_auto_renew|_[0-9]+d$|engagement_drop|days_since'), 0),
       (FROM as_of) AS snapshot_date
FROM train_label AS labels
LEFT JOIN {{member_features}} AS profiles ON profiles.msno = labels.msno
LEFT JOIN {{billing_by_date}} AS billing ON billing.msno = labels.msno
LEFT JOIN {{usage_by_date}} AS listening ON listening.msno = labels.msno
