SELECT max(snapshot_date) AS snapshot_date, count(*) AS total_users,
       round_even(avg(churn_probability), 4) AS avg_churn_probability,
       coalesce(round_even(avg(age) FILTER (age > 0), 2), 0) AS avg_age,
       count(*) FILTER (latest_is_auto_renew > 0) AS auto_renew_users,
       round_even(10000 * count(*) FILTER (risk_band = 'high') / count(*), 0) / 100
           AS high_risk_pct,
       round_even(10000 * count(*) FILTER (listen_days_30d <= 0) / count(*), 0) / 100
           AS inactive_pct,
       round_even(10000 * auto_renew_users / count(*), 0) / 100 AS auto_renew_pct
FROM {{scoring_frame}} JOIN {{ranked_risk_scores}} USING (msno)
