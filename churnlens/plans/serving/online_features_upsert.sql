WITH fresh AS (
    SELECT 'churn:features:' || msno AS store_key, * EXCLUDE (msno) FROM {{subscriber_snapshot}}),
listed AS (
    SELECT store_key, false AS written, field_count, date_text AS snapshot_date,
           list(number ORDER BY place) AS numbers, list(text ORDER BY place) AS categories
    FROM {{online_values}} ANTI JOIN fresh USING (store_key) GROUP BY ALL),
extras AS (
    SELECT store_key, count(*) AS extra_fields
    FROM (SELECT store_key, unnest(map_keys(field_values)) AS name FROM online_features)
    WHERE name <> 'snapshot_date' AND NOT list_contains({{feature_names}}, name) GROUP BY ALL)
FROM {{feature_columns}}
UNION ALL BY NAME
SELECT fresh.* REPLACE (snapshot_date::VARCHAR AS snapshot_date), true AS written,
       (19 + coalesce(extra_fields, 0))::INT AS field_count
FROM fresh LEFT JOIN extras USING (store_key)
