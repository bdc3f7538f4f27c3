SELECT series_id, count(*) AS day_count, avg(sentiment) AS mean_sentiment,
    stddev_samp(sentiment) AS stddev_sentiment, min(sentiment) AS min_sentiment,
    max(sentiment) AS max_sentiment,
    list(sentiment ORDER BY sentiment)[count(*) // 10 + 1] AS p10,
    list(sentiment ORDER BY sentiment)[count(*) * 9 // 10 + 1] AS p90
FROM {{daily_sentiment}}
WHERE sentiment <> 0
GROUP BY series_id
