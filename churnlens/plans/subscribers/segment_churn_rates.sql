WITH cubed AS (
    SELECT city, gender, dominant_payment_method, count(*) AS row_count,
           count(*) FILTER (is_churn = 1) AS churners
    FROM {{build_feature_snapshot}}
    WHERE is_churn IN (0, 1) GROUP BY CUBE (city, gender, dominant_payment_method))
SELECT coalesce(COLUMNS(* EXCLUDE (row_count, churners)), 'all'), row_count, churners,
       churners / row_count AS churn_rate
FROM cubed WHERE row_count > 0
