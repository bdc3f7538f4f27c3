WITH unrounded AS {{newest_ticks}}
SELECT
    series_id, metric_date, recorded_at, sentiment, market_return, vix, anomaly_score, is_anomaly,
    risk_level, divergence_type, divergence_magnitude, backfilled, tick_id
FROM {{stored_decimals}}
