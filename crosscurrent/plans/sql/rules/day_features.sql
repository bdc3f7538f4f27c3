-- Every feature and label for the scored days in the relation "days".
SELECT series_id,
    (forward_drop < -3)::INT AS did_crash,
    CASE WHEN forward_drop < -5 THEN 'severe' WHEN forward_drop < -3 THEN 'moderate' ELSE 'none' END
        AS crash_severity,
    metric_date, recorded_at, sentiment, market_return, vix, divergence_magnitude, anomaly_score,
    is_anomaly::INT AS is_anomaly,
    (risk_level = 'HIGH')::INT AS is_high_risk,
    (risk_level = 'MEDIUM')::INT AS is_medium_risk,
    (risk_level = 'LOW')::INT AS is_low_risk,
    (divergence_type LIKE 'positive%')::INT AS div_positive_news_negative_market,
    (divergence_type LIKE 'negative%')::INT AS div_negative_news_positive_market,
    (divergence_type LIKE 'moderate%')::INT AS div_moderate_divergence,
    (divergence_type LIKE '%vix')::INT AS div_high_vix,
    if(vix > 35, 1, 0) AS vix_panic,
    if(vix > 25 AND vix <= 35, 1, 0) AS vix_high,
    if(vix > 20 AND vix <= 25, 1, 0) AS vix_elevated,
    if(vix <= 20, 1, 0) AS vix_normal,
    round(avg(sentiment) OVER three, 6) AS sentiment_3day_avg,
    round(avg(vix) OVER three, 6) AS vix_3day_avg,
    round(avg(market_return) OVER three, 6) AS market_return_3day_avg,
    round(avg(sentiment) OVER seven, 6) AS sentiment_7day_avg,
    round(avg(vix) OVER seven, 6) AS vix_7day_avg,
    round(avg(market_return) OVER seven, 6) AS market_return_7day_avg,
    sentiment * market_return AS sentiment_x_market,
    vix * divergence_magnitude AS vix_x_divergence,
    sentiment * vix AS sentiment_x_vix,
    lag(sentiment) OVER series AS prev_day_sentiment,
    lag(market_return) OVER series AS prev_day_market,
    lag(vix) OVER series AS prev_day_vix,
    risk_level, divergence_type, len(falls)::INT AS horizon_rows, forward_drop
FROM (
    SELECT *, list_reduce([0e0] || falls, lambda total, fall: total + fall) AS forward_drop
    FROM (
        SELECT *, coalesce(list(if(market_return < 0, market_return, 0)) OVER (
            PARTITION BY series_id ORDER BY metric_date
            ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), []) AS falls
        FROM days
    )
)
WINDOW series AS (PARTITION BY series_id ORDER BY metric_date),
    three AS (PARTITION BY series_id ORDER BY metric_date ROWS 2 PRECEDING),
    seven AS (PARTITION BY series_id ORDER BY metric_date ROWS 6 PRECEDING)
