WITH weeks AS (
    SELECT msno,
           coalesce(sum(total_secs) FILTER (date BETWEEN '2024-03-25' AND '2024-03-31'), 0)
               AS total_secs_last_7d,
           coalesce(sum(total_secs) FILTER (date BETWEEN '2024-03-18' AND '2024-03-24'), 0)
               AS total_secs_prev_7d
    FROM {{dated_logs}} WHERE msno IS NOT NULL GROUP BY msno)
SELECT *,
       CASE WHEN total_secs_prev_7d > 0
            THEN (total_secs_prev_7d - total_secs_last_7d) / total_secs_prev_7d ELSE 0
       END AS engagement_drop_ratio
FROM weeks
