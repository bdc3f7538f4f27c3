SELECT series_id,
    row_number() OVER (PARTITION BY series_id
        ORDER BY anomaly_score DESC, divergence_magnitude DESC, metric_date)::INT AS severity_rank,
    metric_date, anomaly_score, risk_level, divergence_type, divergence_magnitude
FROM {{stored_days}}
WHERE is_anomaly
QUALIFY severity_rank <= 10
