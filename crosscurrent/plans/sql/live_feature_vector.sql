SELECT tick_id, sentiment, market_return, vix, divergence_magnitude, anomaly_score,
    (anomaly_score >= 50)::INT AS is_anomaly,
    (anomaly_score >= 70)::INT AS is_high_risk,
    (anomaly_score BETWEEN 50 AND 69)::INT AS is_medium_risk,
    (anomaly_score < 50)::INT AS is_low_risk,
    0 AS div_positive_news_negative_market,
    0 AS div_negative_news_positive_market,
    0 AS div_moderate_divergence,
    (vix > 25)::INT AS div_high_vix,
    (vix > 35)::INT AS vix_panic,
    (vix > 25 AND vix <= 35)::INT AS vix_high,
    (vix > 20 AND vix <= 25)::INT AS vix_elevated,
    (vix <= 20)::INT AS vix_normal,
    sentiment AS sentiment_3day_avg, vix AS vix_3day_avg, market_return AS market_return_3day_avg,
    sentiment AS sentiment_7day_avg, vix AS vix_7day_avg, market_return AS market_return_7day_avg,
    sentiment * market_return AS sentiment_x_market,
    vix * divergence_magnitude AS vix_x_divergence,
    sentiment * vix AS sentiment_x_vix,
    sentiment AS prev_day_sentiment, market_return AS prev_day_market, vix AS prev_day_vix
FROM {{score_ticks}}
