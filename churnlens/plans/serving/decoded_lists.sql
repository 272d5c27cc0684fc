-- Each subscriber's online record as two lists, the way the scorer reads it.
SELECT store_key[16:] AS msno,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS snapshot_date,
       list(CASE WHEN text <> '' THEN number ELSE 0 END ORDER BY place) AS numbers,
       list(CASE WHEN text <> '' THEN text ELSE 'unknown' END ORDER BY place) AS categories,
       coalesce(list(feature ORDER BY place)
                FILTER (place <= 15 AND text <> '' AND number IS NULL), []) AS bad_fields
FROM {{online_values}}
WHERE starts_with(store_key, 'churn:features:') AND field_count > 0
GROUP BY store_key, date_text
