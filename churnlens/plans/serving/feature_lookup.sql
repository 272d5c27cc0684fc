SELECT msno, bad_fields IS NOT NULL AS found, * EXCLUDE (msno, bad_fields)
FROM (SELECT DISTINCT msno FROM train_label WHERE msno IS NOT NULL)
LEFT JOIN {{online_features_decode}} USING (msno)
