WITH ordered AS (
    SELECT *, lead(tick_at) OVER series AS next_at,
        count(*) FILTER (NOT is_anomaly) OVER series AS normal_before
    FROM {{score_ticks}}
    WINDOW series AS (PARTITION BY series_id ORDER BY tick_at, tick_id)
)
SELECT series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY normal_before)::INTEGER AS episode_no,
    min(tick_at) AS started_at,
    max(tick_at) AS last_seen_at,
    last(next_at ORDER BY tick_at, tick_id) AS cleared_at,
    count(*) AS tick_count,
    count(*) FILTER (risk_level = 'HIGH') AS high_ticks,
    max(anomaly_score) AS peak_score,
    first(tick_id ORDER BY anomaly_score DESC, tick_at, tick_id) AS peak_tick_id,
    first(divergence_type ORDER BY anomaly_score DESC, tick_at, tick_id) AS peak_type
FROM ordered
WHERE is_anomaly
GROUP BY series_id, normal_before
