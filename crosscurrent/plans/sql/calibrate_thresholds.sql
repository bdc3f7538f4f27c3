WITH samples AS (
    SELECT series_id, list(sentiment ORDER BY sentiment) FILTER (sentiment <> 0) AS sentiments
    FROM instruments LEFT JOIN {{daily_sentiment}} USING (series_id)
    GROUP BY series_id
)
SELECT * FROM {{decile_thresholds}}
