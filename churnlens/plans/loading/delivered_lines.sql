-- Every non-empty line of every delivered file; fields is null where the quoting is broken.
WITH files AS (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM csv_deliveries),
numbered AS (
    SELECT delivery_id, target_table, received_at, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM files)
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                              ELSE field END)
       END AS fields
FROM numbered
