WITH as_of AS (SELECT reference_date FROM {{reference_date}})
FROM {{snapshot_as_of}}
