-- Each feature's median and most frequent value over the training rows.
WITH counted AS (
    SELECT *, count(category) OVER (PARTITION BY place, category) AS uses
    FROM train_label JOIN {{newest_values}} USING (msno) WHERE is_churn IN (0, 1))
SELECT place, median(number) AS median,
       first(category ORDER BY uses DESC, category) AS most_frequent
FROM counted GROUP BY place
