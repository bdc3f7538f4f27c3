SELECT series_id, metric_date, sentiment, market_return, vix, COLUMNS('^(is|div)_'),
    vix_panic, vix_high, vix_elevated, vix_normal, COLUMNS('_x_')
FROM {{stored_features}}
