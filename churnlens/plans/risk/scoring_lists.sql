-- Each subscriber's newest features as two lists, with defaults for what is missing.
SELECT msno, snapshot_date, list(coalesce(number, 0) ORDER BY place) AS numbers,
       list(coalesce(category, 'unknown') ORDER BY place) AS categories
FROM {{newest_values}} GROUP BY ALL
