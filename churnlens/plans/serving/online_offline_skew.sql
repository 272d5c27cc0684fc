WITH pairs AS (
    SELECT feature, msno, place <= 15 AND numbers[place] IS NULL AS is_unreadable,
           CASE WHEN place <= 15 THEN abs(numbers[place] - coalesce(number, 0)) END AS difference,
           CASE WHEN place <= 15 THEN difference > 0.000001
                ELSE categories[place] <> coalesce(category, 'unknown') END AS differs
    FROM {{decoded_lists}} JOIN {{document_values}} USING (msno, snapshot_date))
SELECT feature, count(msno) AS pairs, count(*) FILTER (is_unreadable) AS unreadable,
       count(*) FILTER (differs) AS mismatches,
       max(difference) FILTER (differs) AS max_abs_difference
FROM (SELECT unnest({{feature_names}}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY feature
