SELECT series_id, metric_date, prev_day_sentiment, prev_day_market, prev_day_vix,
    coalesce(prev_day_sentiment, first_value(sentiment) OVER series) AS prev_sentiment,
    coalesce(prev_day_market, first_value(market_return) OVER series) AS prev_market,
    coalesce(prev_day_vix, first_value(vix) OVER series) AS prev_vix
FROM {{stored_features}}
WINDOW series AS (PARTITION BY series_id ORDER BY metric_date)
