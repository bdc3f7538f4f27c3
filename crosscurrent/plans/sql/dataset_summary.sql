SELECT file_id, count(*) AS total_days,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    count(*) FILTER (did_crash) AS crash_days,
    sum(is_anomaly)::BIGINT AS anomaly_days,
    sum(is_high_risk)::BIGINT AS high_days,
    sum(is_medium_risk)::BIGINT AS medium_days,
    100 * crash_days / total_days AS crash_pct,
    100 * anomaly_days / total_days AS anomaly_pct
FROM {{run_csv_dataset}}
GROUP BY file_id
