SELECT msno,
       coalesce(city::VARCHAR, 'unknown') AS city,
       CASE WHEN bd BETWEEN 10 AND 100 THEN bd::DOUBLE END AS age,
       CASE WHEN lower(gender) IN ('male', 'female') THEN lower(gender) ELSE 'unknown' END AS gender
FROM members
