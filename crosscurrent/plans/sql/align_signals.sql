SELECT series_id, metric_date, coalesce(news.sentiment, 0) AS sentiment, market_return, vix,
    news.sentiment IS NULL AS sentiment_missing, close_price IS NULL AS price_missing,
    obs_date IS NULL AS vix_missing
FROM {{daily_return}} market
JOIN {{asof_vix}} volatility USING (series_id, metric_date)
LEFT JOIN {{daily_sentiment}} news USING (series_id, metric_date)
