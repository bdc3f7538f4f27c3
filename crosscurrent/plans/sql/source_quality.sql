WITH gaps AS (
    SELECT series_id, unnest(['news', 'market', 'vix']) AS feed,
        unnest([count_if(sentiment_missing), count_if(price_missing),
            count_if(vix_missing)])::BIGINT
            AS missing_days
    FROM {{align_signals}}
    GROUP BY series_id
),
delivered AS (
    SELECT series_id, 'news' AS feed FROM articles
    UNION SELECT series_id, 'market' FROM price_bars
    UNION SELECT series_id, 'vix' FROM vix_payloads
),
thin AS (
    SELECT series_id, count(*) AS thin_days FROM {{daily_sentiment}} WHERE low_confidence GROUP BY 1
)
SELECT series_id, feed,
    CASE WHEN missing_days < 262 THEN 'real' WHEN delivered.feed IS NULL THEN 'unavailable'
        ELSE 'failed' END AS status,
    missing_days, CASE WHEN feed = 'news' THEN coalesce(thin_days, 0) END AS low_confidence_days
FROM gaps LEFT JOIN delivered USING (series_id, feed) LEFT JOIN thin USING (series_id)
