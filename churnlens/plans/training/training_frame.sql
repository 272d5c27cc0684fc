WITH listed AS (
    SELECT msno, list(number ORDER BY place) AS numbers,
           list(coalesce(category, 'unknown') ORDER BY place) AS categories
    FROM {{newest_values}} GROUP BY msno)
FROM train_label JOIN {{feature_columns}} USING (msno) WHERE is_churn IN (0, 1)
