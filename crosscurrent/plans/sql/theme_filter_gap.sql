WITH tones AS (
    SELECT series_id, date_trunc('month', metric_date)::DATE AS month_start, tone,
        unnest(if(for_backfill, ['backfill', 'live'], ['live'])) AS job
    FROM {{toned_articles}}
    WHERE for_live AND metric_date IS NOT NULL AND tone IS NOT NULL
)
SELECT series_id, month_start,
    coalesce(max(tone_count) FILTER (job = 'backfill'), 0) AS backfill_articles,
    max(tone_count) FILTER (job = 'live') AS live_articles,
    coalesce(max(sentiment) FILTER (job = 'backfill'), 0) AS backfill_sentiment,
    max(sentiment) FILTER (job = 'live') AS live_sentiment
FROM {{mean_tone}}
GROUP BY series_id, month_start
