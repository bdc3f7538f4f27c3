WITH unrounded AS {{detect_calibrated}},
stored AS {{stored_decimals}},
days AS (SELECT *, metric_date + INTERVAL 12 HOUR AS recorded_at FROM {{stored_doubles}})
SELECT * FROM {{gold_rows}}
