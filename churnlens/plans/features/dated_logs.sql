-- The listening log with a real date, null where the YYYYMMDD value names no day.
SELECT * REPLACE (
    CASE WHEN date BETWEEN 10000101 AND 99991231
         THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE END AS date)
FROM user_logs
