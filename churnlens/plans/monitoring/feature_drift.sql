WITH cells AS (
    SELECT *, snapshot_date = min(snapshot_date) OVER () AS is_baseline FROM {{document_values}}),
sorted AS (
    SELECT feature, list(number ORDER BY number) AS numbers
    FROM cells WHERE is_baseline AND number IS NOT NULL GROUP BY feature),
cuts AS (
    SELECT feature, list_distinct(list_transform(
        range(1, 10), lambda k: numbers[(k * len(numbers) + 9) // 10])) AS points
    FROM sorted),
binned AS (
    SELECT snapshot_date, is_baseline, feature,
           CASE WHEN number IS NOT NULL
                THEN coalesce(len(list_filter(points, lambda point: point < number)), 0)::VARCHAR
                ELSE category END AS bin
    FROM cells LEFT JOIN cuts USING (feature)),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, feature) AS share
    FROM binned GROUP BY snapshot_date, is_baseline, feature, bin),
sides AS (
    SELECT snapshot_date, feature, bin, share AS now, 0 AS earlier FROM shares WHERE NOT is_baseline
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM shares WHERE NOT is_baseline)),
           feature, bin, 0, share
    FROM shares WHERE is_baseline),
compared AS (
    SELECT snapshot_date, feature, bin, sum(now) AS share,
           greatest(sum(now), 0.0001) AS c, greatest(sum(earlier), 0.0001) AS b
    FROM sides GROUP BY ALL)
SELECT snapshot_date, feature, sum((c - b) * ln(c / b)) AS psi,
       coalesce(sum(share) FILTER (bin IS NULL), 0) AS missing_share, psi > 0.2 AS drift_detected
FROM compared GROUP BY 1, 2
