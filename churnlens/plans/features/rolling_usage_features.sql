WITH days AS (SELECT DISTINCT msno, date AS snapshot_date FROM {{dated_logs}}),
seen_logs AS (
    FROM {{dated_logs}} JOIN days USING (msno) WHERE snapshot_date - date BETWEEN 0 AND 29)
SELECT msno, snapshot_date AS listen_date, listen_days_7d, listen_days_14d, listen_days_30d,
       total_secs_30d, completion_ratio_30d, engagement_drop_ratio,
       (snapshot_date - lag(snapshot_date) OVER (PARTITION BY msno ORDER BY snapshot_date))::INT
           AS days_since_previous_listen
FROM {{usage_by_date}}
