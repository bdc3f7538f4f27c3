WITH readings AS (
    SELECT *, sentiment AS s, market_return AS m, vix AS v, -0.06e0 AS high, -0.45e0 AS low
    FROM {{read_history_csv}}
)
SELECT file_id, line_no, series_id, metric_date, sentiment, market_return, vix,
    abs(sentiment - market_return) AS divergence_magnitude, anomaly_score,
    (anomaly_score >= 50)::INT AS is_anomaly,
    (anomaly_score >= 70)::INT AS is_high_risk,
    (anomaly_score BETWEEN 50 AND 69)::INT AS is_medium_risk,
    (anomaly_score < 50)::INT AS is_low_risk,
    (divergence_type LIKE 'positive%')::INT AS div_positive_news_negative_market,
    (divergence_type LIKE 'negative%')::INT AS div_negative_news_positive_market,
    (divergence_type LIKE 'moderate%')::INT AS div_moderate_divergence,
    (divergence_type = 'none')::INT AS div_none,
    if(vix > 25, 1, 0) AS vix_high,
    if(vix > 35, 1, 0) AS vix_panic,
    if(vix > 25 AND vix <= 35, 1, 0) AS vix_elevated_high,
    if(vix > 20 AND vix <= 25, 1, 0) AS vix_elevated,
    if(vix <= 20, 1, 0) AS vix_normal,
    sentiment * market_return AS sentiment_market_interaction,
    vix * abs(sentiment - market_return) AS vix_divergence_interaction,
    sentiment * vix AS sentiment_vix_interaction
FROM {{divergence_rule}}
