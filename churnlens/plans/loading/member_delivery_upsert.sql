WITH known AS (
    SELECT * REPLACE (
        CASE WHEN registration_init_time BETWEEN 10000101 AND 99991231
             THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE
        END AS registration_init_time)
    FROM members
    WHERE msno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msno
        ORDER BY members.registration_init_time DESC NULLS LAST, bd DESC NULLS LAST,
                 city DESC NULLS LAST, registered_via DESC NULLS LAST, gender DESC NULLS LAST) = 1),
delivered AS (
    SELECT texts['msno'] AS msno, texts['city']::INT AS city, texts['bd']::INT AS bd,
           texts['gender'] AS gender, texts['registered_via']::INT AS registered_via,
           days['registration_init_time'] AS registration_init_time, delivery_id
    FROM {{accepted_records}}
    WHERE target_table = 'members' AND msno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msno ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1)
SELECT *, CASE WHEN msno IN (SELECT msno FROM known) THEN 'updated' ELSE 'inserted' END AS action
FROM delivered
UNION ALL
SELECT *, NULL, 'kept' FROM known ANTI JOIN delivered USING (msno)
