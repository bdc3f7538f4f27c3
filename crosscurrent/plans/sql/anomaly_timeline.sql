SELECT metric_date, count(*) AS series_count,
    count(*) FILTER (risk_level = 'HIGH') AS high_count,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_count,
    100 * (high_count + medium_count) / series_count AS anomaly_pct,
    avg(anomaly_score) AS mean_score,
    first(series_id ORDER BY anomaly_score DESC, divergence_magnitude DESC, series_id)
        AS worst_series_id,
    max(anomaly_score) AS worst_score
FROM {{stored_days}}
GROUP BY metric_date
