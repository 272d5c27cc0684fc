-- The records of the accepted files, as maps from column name to text and to day.
SELECT delivery_id, target_table, received_at, line_no,
       map(list(name ORDER BY name), list(text ORDER BY name)) AS texts,
       map(list(name ORDER BY name), list(day ORDER BY name)) AS days
FROM {{delivered_values}}
WHERE delivery_id IN (SELECT delivery_id FROM {{delivery_validation}} WHERE status = 'ok')
GROUP BY ALL
