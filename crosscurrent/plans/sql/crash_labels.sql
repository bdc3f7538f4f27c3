SELECT series_id, metric_date, horizon_rows, forward_drop, did_crash, crash_severity
FROM {{stored_features}}
