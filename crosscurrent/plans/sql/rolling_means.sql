SELECT series_id, metric_date, COLUMNS('_avg') FROM {{stored_features}}
