-- One row per online record and feature, with its text and the number that the text spells.
WITH wanted AS (
    SELECT *, unnest({{feature_names}}) AS feature, unnest(range(1, 19)) AS place
    FROM online_features)
SELECT store_key, cardinality(field_values)::INT AS field_count,
       field_values['snapshot_date'] AS date_text, place, feature, field_values[feature] AS text,
       CASE WHEN regexp_full_match(text, {{number_pattern}}) AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
FROM wanted
