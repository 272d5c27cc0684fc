WITH newest AS (
    SELECT * REPLACE (coalesce(category, 'unknown') AS category) FROM {{newest_values}}),
seen AS (
    SELECT DISTINCT place, category AS known
    FROM train_label JOIN newest USING (msno) WHERE is_churn IN (0, 1) AND place > 15)
SELECT msno,
       list(CASE WHEN place <= 15 THEN coalesce(number, median, 0)
                 ELSE (category = known)::DOUBLE END
            ORDER BY place, known) FILTER (place <= 15 OR known IS NOT NULL) AS vector,
       (3 - count(*) FILTER (category = known))::INT AS unseen_count
FROM newest LEFT JOIN {{feature_fills}} USING (place) LEFT JOIN seen USING (place)
GROUP BY msno
