WITH listed AS (
    SELECT msno, list(coalesce(number, median, 0) ORDER BY place) AS numbers,
           list(coalesce(category, most_frequent, 'unknown') ORDER BY place) AS categories,
           count(*) FILTER (number IS NULL AND category IS NULL)::INT AS filled_count
    FROM {{newest_values}} LEFT JOIN {{feature_fills}} USING (place) GROUP BY msno)
SELECT * EXCLUDE (filled_count), filled_count FROM {{feature_columns}}
