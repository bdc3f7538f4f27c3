SELECT scored.* EXCLUDE (
        sentiment_market_interaction, vix_divergence_interaction, sentiment_vix_interaction),
    round(avg(sentiment) OVER three, 6) AS sentiment_3d_avg,
    round(avg(market_return) OVER three, 6) AS market_3d_avg,
    round(avg(vix) OVER three, 6) AS vix_3d_avg,
    round(avg(sentiment) OVER seven, 6) AS sentiment_7d_avg,
    round(avg(market_return) OVER seven, 6) AS market_7d_avg,
    round(avg(vix) OVER seven, 6) AS vix_7d_avg,
    sentiment_market_interaction, vix_divergence_interaction, sentiment_vix_interaction,
    coalesce(lag(sentiment) OVER file, first_value(sentiment) OVER file) AS prev_sentiment,
    coalesce(lag(market_return) OVER file, first_value(market_return) OVER file) AS prev_market,
    coalesce(lag(vix) OVER file, first_value(vix) OVER file) AS prev_vix,
    did_crash,
    if(row_number() OVER file <= count(*) OVER (PARTITION BY file_id) * 4 // 5, 'train', 'test')
        AS split
FROM {{score_history}} scored
JOIN (SELECT file_id, line_no, did_crash FROM {{read_history_csv}}) USING (file_id, line_no)
WINDOW file AS (PARTITION BY file_id ORDER BY metric_date, line_no),
    three AS (PARTITION BY file_id ORDER BY metric_date, line_no ROWS 2 PRECEDING),
    seven AS (PARTITION BY file_id ORDER BY metric_date, line_no ROWS 6 PRECEDING)
