-- The feature values of each subscriber's newest document, null where missing.
FROM {{document_values}}
QUALIFY rank() OVER (PARTITION BY msno ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
