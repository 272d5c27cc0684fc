-- Every version's probability and band for each row of the enclosing statement's model_input.
SELECT msno, model_version, 1 / (1 + exp(-sum(value ORDER BY tree_no))) AS churn_probability,
       CASE WHEN churn_probability <= 0.4 THEN 'low' WHEN churn_probability <= 0.7 THEN 'medium'
            ELSE 'high' END AS risk_band,
       model_version = (SELECT max(model_version) FROM model_trees) AS is_production
FROM {{tree_values}} GROUP BY msno, model_version
