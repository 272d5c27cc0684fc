WITH as_of AS (SELECT DATE '2024-03-31')
FROM {{snapshot_as_of}}
