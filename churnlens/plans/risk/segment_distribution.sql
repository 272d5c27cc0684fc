WITH memberships AS (
    SELECT unnest(['gender', 'city', 'payment_method']) AS dimension,
           unnest([gender, city, dominant_payment_method]) AS stored
    FROM {{scoring_frame}}),
counted AS (
    SELECT dimension, if(stored = '', 'unknown', stored) AS segment, count(*) AS user_count
    FROM memberships GROUP BY ALL),
largest AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY user_count DESC, segment) AS place
    FROM counted QUALIFY place <= if(dimension = 'gender', 4, 8))
SELECT dimension, place::INT AS segment_rank, segment,
       CASE WHEN segment = 'unknown' THEN 'Not known'
            WHEN dimension = 'gender' AND segment = 'male' THEN 'Male'
            WHEN dimension = 'gender' AND segment = 'female' THEN 'Female'
            ELSE segment END AS segment_label,
       user_count,
       round_even(10000 * user_count / sum(user_count) OVER (PARTITION BY dimension), 0) / 100
           AS pct
FROM largest
