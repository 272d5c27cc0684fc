-- Billing features per subscriber and snapshot_date of the enclosing statement's seen_billing.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY msno, snapshot_date, payment_method_id) AS uses
    FROM seen_billing WHERE msno IS NOT NULL)
SELECT msno, snapshot_date,
       count(*)::DOUBLE AS transaction_count,
       coalesce((coalesce(max(membership_expire_date), snapshot_date) - min(transaction_date))
                / 30::DOUBLE, 0) AS service_months,
       max(coalesce(is_cancel, 0))::DOUBLE AS had_cancel,
       first(coalesce(payment_method_id::VARCHAR, 'unknown')
             ORDER BY uses DESC, payment_method_id NULLS FIRST) AS dominant_payment_method,
       first(coalesce(is_auto_renew, 0)::DOUBLE
             ORDER BY transaction_date DESC NULLS FIRST, membership_expire_date DESC NULLS LAST,
                      is_auto_renew DESC NULLS LAST) AS latest_is_auto_renew
FROM counted GROUP BY msno, snapshot_date
