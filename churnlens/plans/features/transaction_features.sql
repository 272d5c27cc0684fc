WITH seen_billing AS (SELECT *, DATE '2024-03-31' AS snapshot_date FROM {{dated_billing}})
SELECT * EXCLUDE (snapshot_date) FROM {{billing_by_date}}
