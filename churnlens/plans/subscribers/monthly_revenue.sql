WITH billed AS (
    SELECT *, actual_amount_paid AS amount, coalesce(is_cancel, 0) = 0 AS is_order
    FROM {{dated_billing}} WHERE transaction_date <= '2024-03-31')
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(DISTINCT msno) FILTER (is_order AND amount > 0) AS paying_users,
       count(*) FILTER (is_order AND amount > 0) AS payments,
       count(*) FILTER (NOT is_order) AS cancellations,
       coalesce(sum(amount) FILTER (is_order AND amount > 0), 0) AS revenue,
       coalesce(sum(plan_list_price - amount)
                FILTER (is_order AND amount BETWEEN 0 AND plan_list_price), 0) AS discounts,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS refunds,
       revenue / nullif(paying_users, 0) AS revenue_per_payer
FROM billed GROUP BY 1
