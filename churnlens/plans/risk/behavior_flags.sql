WITH flagged AS (
    SELECT unnest(['inactive_30d', 'strong_drop', 'cancelled_before']) AS flag,
           unnest([listen_days_30d <= 0, engagement_drop_ratio >= 0.5, had_cancel > 0]) AS has_flag
    FROM {{scoring_frame}})
SELECT flag, count(*) FILTER (has_flag) AS user_count,
       round_even(10000 * user_count / count(*), 0) / 100 AS pct
FROM flagged GROUP BY flag
