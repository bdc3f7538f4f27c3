SELECT series_id, count(*) AS total_days,
    count(*) FILTER (day.is_anomaly) AS anomaly_days,
    count(*) FILTER (day.risk_level = 'HIGH') AS high_days,
    count(*) FILTER (day.risk_level = 'MEDIUM') AS medium_days,
    100 * anomaly_days / total_days AS anomaly_pct,
    count(*) - count(recorded_at) AS metrics_inserted,
    count(recorded_at) - count(metric_id) AS metrics_replaced,
    count(metric_id) AS metrics_skipped
FROM {{detect_calibrated}} day LEFT JOIN {{stored_days}} USING (series_id, metric_date)
GROUP BY series_id
