SELECT split, gold.* EXCLUDE (
    series_id, crash_severity, metric_date, recorded_at, risk_level, divergence_type)
FROM {{run_gold_etl}} gold JOIN {{chronological_split}} USING (series_id, metric_date)
