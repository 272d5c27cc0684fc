WITH months AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-03-01', INTERVAL 1 MONTH))::DATE
        AS month_start),
spells AS (SELECT *, CASE WHEN lapsed THEN end_date END AS lost_on FROM {{membership_spells}})
SELECT month_start,
       count(*) FILTER (start_date < month_start) AS opening,
       count(*) FILTER (start_date >= month_start AND spell_no = 1) AS joined,
       count(*) FILTER (start_date >= month_start AND spell_no > 1) AS returned,
       count(*) FILTER (lost_on <= last_day(month_start)) AS lost,
       opening + joined + returned - lost AS closing,
       count(*) FILTER (start_date < month_start AND lost_on <= last_day(month_start))
           / nullif(opening, 0) AS churn_rate
FROM months
LEFT JOIN spells ON start_date <= last_day(month_start) AND (lost_on < month_start) IS NOT TRUE
GROUP BY month_start
