WITH readings AS (
    SELECT *, sentiment AS s, market_return AS m, vix AS v, sentiment_high AS high,
        sentiment_low AS low
    FROM {{align_signals}} JOIN {{calibrate_thresholds}} USING (series_id)
)
SELECT series_id, metric_date, sentiment, market_return, vix, anomaly_score, is_anomaly, risk_level,
    divergence_type, divergence_magnitude
FROM {{divergence_rule}}
