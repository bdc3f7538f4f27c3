WITH flat AS (
    SELECT DISTINCT tick_id, series_id, tick_at, sources.news.sentiment AS tone,
        sources.market.return_pct AS move, sources.vix.reading AS fear
    FROM tick_records
),
signals AS (
    SELECT *,
        if(isfinite(tone), tone, 0) AS sentiment,
        if(isfinite(move), move, 0) AS market_return,
        if(isfinite(fear), fear, 20) AS vix,
        (isfinite(tone) AND isfinite(move) AND isfinite(fear)) IS NOT TRUE AS used_default
    FROM flat
)
SELECT tick_id, series_id, tick_at, sentiment, market_return, vix, used_default, anomaly_score,
    is_anomaly, risk_level, divergence_type, divergence_magnitude
FROM {{fixed_rule}}
