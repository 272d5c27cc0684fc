-- One row per stored document and feature, with its number or its category; null where missing.
WITH wanted AS (
    SELECT *, unnest({{feature_names}}) AS feature, unnest(range(1, 19)) AS place
    FROM feature_snapshots),
found AS (
    SELECT * EXCLUDE (features),
           json_extract(CASE WHEN json_valid(features) THEN features END, '$.' || feature) AS member
    FROM wanted),
spelled AS (SELECT *, json_type(member) AS kind, member ->> '$' AS text FROM found)
SELECT snapshot_id, msno, snapshot_date, created_at, place, feature,
       CASE WHEN place <= 15 AND regexp_full_match(text, {{number_pattern}})
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN place > 15 AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text END AS category
FROM spelled
