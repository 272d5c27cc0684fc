-- Counts, rank-sum AUC and log loss per grp of the enclosing statement's grouped.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY churn_probability)
              + (count(*) OVER (PARTITION BY grp, churn_probability) - 1) / 2 AS mid_rank
    FROM grouped)
SELECT grp, count(*) AS predictions, count(*) FILTER (outcome = 1) AS churners,
       avg(churn_probability) AS mean_probability,
       (sum(mid_rank * outcome) - churners * (churners + 1) / 2)
           / nullif(churners * (predictions - churners), 0) AS auc,
       avg(loss) AS log_loss
FROM ranked GROUP BY grp
