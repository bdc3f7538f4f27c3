SELECT risk_level, divergence_type, count(*) AS day_count,
    count(*) FILTER (did_crash = 1) AS crash_days,
    count(*) FILTER (crash_severity = 'severe') AS severe_days,
    crash_days / day_count AS crash_rate,
    crash_rate / nullif(any_value(overall_rate), 0) AS lift,
    avg(forward_drop) AS mean_forward_drop
FROM (
    SELECT *, avg(did_crash) OVER () AS overall_rate FROM {{stored_features}} WHERE horizon_rows = 7
)
GROUP BY risk_level, divergence_type
