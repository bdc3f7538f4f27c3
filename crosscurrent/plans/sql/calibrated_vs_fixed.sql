WITH signals AS {{align_signals}}
SELECT series_id, own.risk_level AS calibrated_level, fixed.risk_level AS fixed_level,
    count(*) AS day_count,
    count(*) FILTER (own.divergence_type <> fixed.divergence_type) AS type_changes
FROM {{detect_calibrated}} own JOIN {{fixed_rule}} fixed USING (series_id, metric_date)
GROUP BY ALL
