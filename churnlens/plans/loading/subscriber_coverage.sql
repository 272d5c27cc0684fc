WITH ids AS (
    SELECT msno FROM train_label UNION SELECT msno FROM members
    UNION SELECT msno FROM billing_transactions UNION SELECT msno FROM user_logs)
SELECT (msno IN (SELECT msno FROM train_label)) IS TRUE AS has_label,
       (msno IN (SELECT msno FROM members)) IS TRUE AS has_profile,
       (msno IN (SELECT msno FROM billing_transactions)) IS TRUE AS has_billing,
       (msno IN (SELECT msno FROM user_logs)) IS TRUE AS has_logs,
       count(*) AS subscribers
FROM ids WHERE msno IS NOT NULL GROUP BY 1, 2, 3, 4
