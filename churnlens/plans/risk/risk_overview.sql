SELECT risk_band, bands.risk_band_label, count(msno) AS user_count,
       round_even(10000 * user_count / sum(user_count) OVER (), 0) / 100 AS pct
FROM {{band_labels}} AS bands LEFT JOIN {{ranked_risk_scores}} USING (risk_band) GROUP BY 1, 2
