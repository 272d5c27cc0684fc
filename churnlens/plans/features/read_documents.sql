-- Every stored document with its 18 features, null where missing.
WITH listed AS (
    SELECT msno, snapshot_date, snapshot_id, created_at,
           list(number ORDER BY place) AS numbers, list(category ORDER BY place) AS categories
    FROM {{document_values}} GROUP BY ALL)
FROM {{feature_columns}}
