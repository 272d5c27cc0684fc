FROM (VALUES ('high', 'High risk'), ('medium', 'Watch'), ('low', 'Stable'))
    AS bands (risk_band, risk_band_label)
