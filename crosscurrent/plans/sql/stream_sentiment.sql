WITH tones AS (
    SELECT series_id, time_bucket(INTERVAL 15 MINUTE, moment) AS window_start, tone
    FROM (
        SELECT *, try_strptime(published::VARCHAR, '%Y%m%d%H%M%S') AS moment FROM {{toned_articles}}
    )
    WHERE for_live AND tone IS NOT NULL AND strftime(moment, '%Y%m%d%H%M%S') = published::VARCHAR
)
SELECT series_id, window_start, tone_count AS article_count, sentiment FROM {{mean_tone}}
