WITH lines AS (FROM {{delivered_lines}}),
headers AS (
    SELECT delivery_id, bool_and(len(list_filter(fields, lambda f: f = name)) = 1) AS is_bound
    FROM lines JOIN {{declared_columns}} USING (target_table) WHERE line_no = 1 GROUP BY ALL),
sizes AS (SELECT delivery_id, count(*) - 1 AS records FROM lines GROUP BY ALL),
faults AS (
    SELECT delivery_id, count(DISTINCT line_no) AS faulty
    FROM {{delivered_values}}
    WHERE is_malformed OR CASE
        WHEN text IS NULL THEN name = 'is_churn'
        WHEN regexp_matches(name, 'msno|gender|date|time') THEN false
        WHEN regexp_matches(name, 'num_|secs|price|paid') THEN NOT (
            regexp_full_match(text, {{number_pattern}})
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false))
        ELSE NOT regexp_full_match(text, ' *[+-]?[0-9]+ *') OR try_cast(text AS INT) IS NULL END
    GROUP BY ALL)
SELECT delivery_id,
       CASE WHEN target_table NOT IN (SELECT target_table FROM {{declared_columns}})
                THEN 'unknown_table'
            WHEN is_bound IS NOT TRUE THEN 'bad_header'
            WHEN faulty > 0 THEN 'bad_records'
            ELSE 'ok' END AS status,
       coalesce(records, 0) AS record_count,
       CASE WHEN is_bound THEN coalesce(faulty, 0) END AS bad_records
FROM csv_deliveries
LEFT JOIN headers USING (delivery_id)
LEFT JOIN sizes USING (delivery_id)
LEFT JOIN faults USING (delivery_id)
