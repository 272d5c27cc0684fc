-- Each request once, with the subscriber that it names and the status that it gets.
WITH parsed AS (
    SELECT DISTINCT request_id, requested_at, request_source,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.msno') AS member
    FROM prediction_requests),
named AS (
    SELECT *, CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END AS msno FROM parsed)
SELECT request_id, requested_at, request_source, msno, snapshot_date,
       CASE WHEN msno IS NULL THEN 422 WHEN bad_fields IS NULL THEN 404
            WHEN len(bad_fields) > 0 THEN 500 ELSE 200 END AS status
FROM named LEFT JOIN {{decoded_lists}} USING (msno)
