WITH model_input AS (FROM {{scoring_lists}}),
scores AS (FROM {{version_scores}})
SELECT old.model_version AS earlier_version, old.risk_band AS earlier_band,
       new.risk_band AS production_band, count(*) AS user_count,
       count(*) FILTER ((old.churn_probability >= 0.5) <> (new.churn_probability >= 0.5))
           AS flipped,
       avg(abs(old.churn_probability - new.churn_probability)) AS mean_abs_change,
       max(abs(old.churn_probability - new.churn_probability)) AS max_abs_change
FROM scores AS old JOIN scores AS new USING (msno)
WHERE new.is_production AND NOT old.is_production GROUP BY ALL
