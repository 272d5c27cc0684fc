WITH listens AS (
    SELECT DISTINCT msno, date FROM {{dated_logs}} WHERE msno IS NOT NULL AND date IS NOT NULL),
recency AS (
    SELECT days.date AS activity_date, msno, min(days.date - listens.date) AS ago
    FROM (SELECT DISTINCT date FROM listens) AS days
    JOIN listens ON listens.date BETWEEN days.date - 30 AND days.date
    GROUP BY ALL)
SELECT activity_date, count(*) FILTER (ago = 0) AS listeners_1d,
       count(*) FILTER (ago < 7) AS listeners_7d, count(*) FILTER (ago < 30) AS listeners_30d,
       count(*) FILTER (ago = 30) AS newly_inactive
FROM recency GROUP BY activity_date
