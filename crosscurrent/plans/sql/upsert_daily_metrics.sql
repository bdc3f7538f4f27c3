WITH offered AS (SELECT * FROM {{stored_days}} UNION ALL BY NAME SELECT * FROM {{newest_ticks}}),
unrounded AS (
    SELECT DISTINCT ON (series_id, metric_date) *
    FROM offered
    ORDER BY backfilled, recorded_at DESC, tick_id NULLS LAST
)
SELECT
    series_id, metric_date, recorded_at, sentiment, market_return, vix, anomaly_score, is_anomaly,
    risk_level, divergence_type, divergence_magnitude, backfilled, metric_id
FROM {{stored_decimals}}
