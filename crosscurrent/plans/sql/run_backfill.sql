WITH offered AS (
    SELECT *, if(metric_id IS NULL, 3, 1) AS precedence FROM {{stored_days}}
    UNION ALL BY NAME
    SELECT *, metric_date + INTERVAL 12 HOUR AS recorded_at, true AS backfilled,
        strftime(metric_date, 'daily_%Y%m%d') AS metric_id, 2 AS precedence
    FROM {{detect_calibrated}}
),
unrounded AS (SELECT DISTINCT ON (series_id, metric_date) * FROM offered ORDER BY precedence)
SELECT
    series_id, metric_date, recorded_at, sentiment, market_return, vix, anomaly_score, is_anomaly,
    risk_level, divergence_type, divergence_magnitude, backfilled, metric_id
FROM {{stored_decimals}}
