-- The last tick of each series and day, shaped like a row of daily metrics.
SELECT * EXCLUDE (tick_at, used_default), tick_at::DATE AS metric_date, tick_at AS recorded_at,
    false AS backfilled
FROM {{score_ticks}}
QUALIFY row_number() OVER (
    PARTITION BY series_id, tick_at::DATE ORDER BY tick_at DESC, tick_id DESC) = 1
