WITH listed AS (FROM {{scoring_lists}})
FROM {{feature_columns}}
