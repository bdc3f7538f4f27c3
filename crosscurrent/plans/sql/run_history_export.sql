SELECT series_id, metric_date, sentiment, market_return, vix,
    coalesce(close_price, 0) AS close_price, market_return < -2 AS did_crash
FROM {{align_signals}} JOIN {{daily_return}} USING (series_id, metric_date, market_return)
