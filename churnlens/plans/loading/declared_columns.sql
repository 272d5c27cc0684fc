-- The columns of each raw table.
SELECT target_table, unnest(names) AS name
FROM (VALUES
    ('train_label', ['msno', 'is_churn']),
    ('members', ['msno', 'city', 'bd', 'gender', 'registered_via', 'registration_init_time']),
    ('billing_transactions',
     ['msno', 'payment_method_id', 'payment_plan_days', 'plan_list_price', 'actual_amount_paid',
      'is_auto_renew', 'transaction_date', 'membership_expire_date', 'is_cancel']),
    ('user_logs',
     ['msno', 'date', 'num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq', 'total_secs'])
) AS declared (target_table, names)
