WITH fresh AS (FROM {{subscriber_snapshot}}),
matched AS (FROM fresh LEFT JOIN feature_snapshots USING (msno, snapshot_date))
SELECT msno, snapshot_date, snapshot_id, 'kept' AS action,
       * EXCLUDE (msno, snapshot_date, snapshot_id)
FROM {{read_documents}} ANTI JOIN fresh USING (msno, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (snapshot_id, features, source_pipeline, created_at),
       coalesce(matched.snapshot_id,
                (SELECT coalesce(max(snapshot_id), 0) FROM feature_snapshots)
                + row_number() OVER (PARTITION BY matched.snapshot_id ORDER BY msno))
           AS snapshot_id,
       CASE WHEN matched.snapshot_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       TIMESTAMPTZ '2024-04-08 00:00:00+00' AS created_at
FROM matched
