WITH model_input AS (FROM {{scoring_lists}}),
staged AS (
    SELECT msno, tree_no,
           1 / (1 + exp(-sum(value) OVER (PARTITION BY msno ORDER BY tree_no))) AS probability
    FROM {{tree_values}} WHERE model_version = (SELECT max(model_version) FROM model_trees)),
curve AS (
    SELECT tree_no,
           avg(-ln(greatest(if(is_churn = 1, probability, 1 - probability), 1e-15))) AS log_loss,
           count(*) FILTER ((probability >= 0.5)::INT <> is_churn) AS errors
    FROM staged JOIN train_label USING (msno) WHERE is_churn IN (0, 1) GROUP BY tree_no)
SELECT *, row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best FROM curve
