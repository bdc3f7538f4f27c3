WITH trained AS (
    UNPIVOT (
        SELECT * EXCLUDE (
            series_id, did_crash, crash_severity, metric_date, recorded_at, risk_level,
            divergence_type), sentiment AS s, market_return AS m, vix AS v
        FROM {{run_gold_etl}}
    ) ON COLUMNS(* EXCLUDE (s, m, v)) INTO NAME feature_name VALUE gold_value
),
gaps AS (
    SELECT feature_name, abs(gold_value - CASE
        WHEN feature_name = 'div_high_vix' THEN (v > 25)::INT
        WHEN starts_with(feature_name, 'div_') THEN 0
        WHEN NOT regexp_matches(feature_name, '_avg|prev_day_') THEN gold_value
        WHEN contains(feature_name, 'sentiment') THEN s
        WHEN contains(feature_name, 'market') THEN m
        ELSE v END) AS gap
    FROM trained
)
SELECT feature_name, count(*) AS row_count, count(*) FILTER (gap > 1e-9) AS differing_rows,
    avg(if(gap > 1e-9, gap, 0)) AS mean_gap, max(if(gap > 1e-9, gap, 0)) AS max_gap
FROM gaps
GROUP BY feature_name
