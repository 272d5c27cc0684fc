WITH memberships AS (
    SELECT churn_probability, outcome, loss,
           unnest(['gender', 'city', 'payment_method']) AS dimension,
           unnest([gender, city, dominant_payment_method]) AS stored
    FROM {{judged_predictions}} LEFT JOIN {{read_documents}} USING (msno, snapshot_date)),
grouped AS (
    SELECT *, {'dimension': dimension, 'segment': if(stored <> '', stored, 'unknown')} AS grp
    FROM memberships)
SELECT grp.*, * EXCLUDE (grp) FROM {{quality_by_group}}
