WITH months AS (
    SELECT series_id, make_date(2024, unnest(range(1, 13)), 1) AS month_start FROM instruments
),
samples AS (
    SELECT series_id, month_start,
        list(sentiment ORDER BY sentiment) FILTER (sentiment <> 0 AND metric_date < month_start)
            AS sentiments
    FROM months LEFT JOIN {{daily_sentiment}} USING (series_id)
    GROUP BY series_id, month_start
),
readings AS (
    SELECT *, sentiment AS s, market_return AS m, vix AS v, sentiment_high AS high,
        sentiment_low AS low
    FROM {{align_signals}} JOIN {{decile_thresholds}} USING (series_id)
    WHERE date_trunc('month', metric_date) = month_start
)
SELECT series_id, month_start, day_count, sentiment_high, sentiment_low,
    count(*) FILTER (anomaly_score >= 50) AS anomaly_days,
    count(*) FILTER (anomaly_score >= 70) AS high_days
FROM {{divergence_rule}}
GROUP BY ALL
