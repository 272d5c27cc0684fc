WITH listed AS (FROM {{decoded_lists}})
SELECT * EXCLUDE (bad_fields), bad_fields FROM {{feature_columns}}
