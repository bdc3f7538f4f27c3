SELECT article_id, series_id, metric_date, tone
FROM {{toned_articles}}
WHERE for_backfill AND metric_date IS NOT NULL
