-- One row per delivered record and declared column, bound by the file's header.
WITH lines AS (FROM {{delivered_lines}}),
bound AS (
    SELECT record.delivery_id, record.target_table, record.received_at, record.line_no, name,
           record.fields IS NULL OR len(record.fields) > len(head.fields) AS is_malformed,
           record.fields[list_position(head.fields, name)] AS field
    FROM lines AS record
    JOIN lines AS head ON head.delivery_id = record.delivery_id AND head.line_no = 1
    JOIN {{declared_columns}} AS declared ON declared.target_table = record.target_table
    WHERE record.line_no > 1)
SELECT *,
       CASE WHEN field NOT IN ('', 'NA', 'N/A', 'None', 'null') THEN field END AS text,
       CASE WHEN regexp_full_match(field, '[0-9]{8}') AND field >= '0001'
            THEN try_strptime(field, '%Y%m%d')::DATE END AS day
FROM bound
