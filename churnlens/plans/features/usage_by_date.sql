-- Usage features per subscriber and snapshot_date of the enclosing statement's seen_logs.
WITH aged AS (SELECT *, snapshot_date - date AS ago FROM seen_logs WHERE msno IS NOT NULL),
totals AS (
    SELECT msno, snapshot_date,
           count(DISTINCT date) FILTER (ago BETWEEN 0 AND 6)::DOUBLE AS listen_days_7d,
           count(DISTINCT date) FILTER (ago BETWEEN 0 AND 13)::DOUBLE AS listen_days_14d,
           count(DISTINCT date) FILTER (ago BETWEEN 0 AND 29)::DOUBLE AS listen_days_30d,
           coalesce(sum(num_25) FILTER (ago BETWEEN 0 AND 29), 0)::DOUBLE AS num_25_30d,
           coalesce(sum(num_50) FILTER (ago BETWEEN 0 AND 29), 0)::DOUBLE AS num_50_30d,
           coalesce(sum(num_100) FILTER (ago BETWEEN 0 AND 29), 0)::DOUBLE AS num_100_30d,
           coalesce(sum(total_secs) FILTER (ago BETWEEN 0 AND 29), 0) AS total_secs_30d,
           sum(list_sum([num_25, num_50, num_75, num_985, num_100]::DOUBLE[]))
               FILTER (ago BETWEEN 0 AND 29) AS tracks,
           coalesce(sum(total_secs) FILTER (ago BETWEEN 0 AND 6), 0) AS last_week,
           sum(total_secs) FILTER (ago BETWEEN 7 AND 13) AS week_before,
           min(ago)::DOUBLE AS least_ago
    FROM aged GROUP BY ALL)
SELECT * EXCLUDE (tracks, last_week, week_before, least_ago),
       CASE WHEN tracks > 0 THEN num_100_30d / tracks ELSE 0 END AS completion_ratio_30d,
       CASE WHEN week_before > 0 THEN (week_before - last_week) / week_before ELSE 0
       END AS engagement_drop_ratio,
       least_ago AS days_since_last_listen
FROM totals
