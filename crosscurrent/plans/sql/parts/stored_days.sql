-- The stored days, typed and scored.
WITH signals AS (
    SELECT series_id, metric_date::DATE AS metric_date,
        replace(recorded_at, '+00:00', '')::TIMESTAMP AS recorded_at,
        sentiment::VARCHAR::DOUBLE AS sentiment, market_return::VARCHAR::DOUBLE AS market_return,
        vix::VARCHAR::DOUBLE AS vix, backfilled, metric_id
    FROM daily_signals
)
SELECT * FROM {{fixed_rule}}
