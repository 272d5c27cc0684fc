SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'billing_transactions', count(*) FROM billing_transactions
UNION ALL SELECT 'user_logs', count(*) FROM user_logs
UNION ALL SELECT 'train_label', count(*) FROM train_label
