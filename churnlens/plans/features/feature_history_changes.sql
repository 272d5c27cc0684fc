WITH paired AS (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_date,
           lag(number) OVER by_date AS old_number, lag(category) OVER by_date AS old_category
    FROM {{document_values}}
    WINDOW by_date AS (PARTITION BY msno, feature ORDER BY snapshot_date))
SELECT msno, snapshot_date, previous_date,
       coalesce(list(feature ORDER BY place) FILTER (
           number IS DISTINCT FROM old_number OR category IS DISTINCT FROM old_category), [])
           AS changed_features,
       max(number - old_number) FILTER (feature = 'listen_days_30d') AS listen_days_change,
       count(*) FILTER (feature = 'latest_is_auto_renew' AND old_number > 0 AND number = 0) > 0
           AS auto_renew_stopped
FROM paired WHERE previous_date IS NOT NULL GROUP BY ALL
