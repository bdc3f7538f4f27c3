WITH tones AS (SELECT series_id, metric_date, tone FROM {{scan_articles}})
SELECT series_id, metric_date, sentiment, row_count AS article_count,
    row_count < 100 OR tone_count = 0 AS low_confidence
FROM {{mean_tone}}
