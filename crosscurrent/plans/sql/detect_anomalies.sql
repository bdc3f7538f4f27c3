SELECT series_id, metric_date, anomaly_score, is_anomaly, risk_level, divergence_type,
    divergence_magnitude
FROM {{stored_days}}
