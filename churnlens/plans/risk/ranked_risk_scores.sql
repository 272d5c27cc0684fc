WITH model_input AS (FROM {{scoring_lists}})
SELECT msno, row_number() OVER (ORDER BY churn_probability DESC, msno) AS risk_rank,
       churn_probability, risk_band, risk_band_label, model_version
FROM {{version_scores}} JOIN {{band_labels}} USING (risk_band) WHERE is_production
