WITH days AS {{merged_days}}
SELECT series_id, metric_date, sentiment, market_return, vix, COLUMNS('_avg|prev_day_')
FROM {{day_features}} SEMI JOIN {{newest_ticks}} USING (series_id, metric_date)
