WITH closes AS (SELECT * FROM {{read_price_bars}} WHERE close_price IS NOT NULL),
matched AS (
    SELECT day.series_id, metric_date,
        CASE WHEN metric_date - latest.bar_date <= 7 THEN latest.close_price END AS close_price,
        CASE WHEN metric_date - earlier.bar_date <= 14 THEN earlier.close_price END
            AS previous_close
    FROM {{weekdays}} day
    ASOF LEFT JOIN closes latest
        ON day.series_id = latest.series_id AND metric_date >= latest.bar_date
    ASOF LEFT JOIN closes earlier
        ON day.series_id = earlier.series_id AND metric_date > earlier.bar_date
)
SELECT *, coalesce(
    printf('%.2f', (close_price - previous_close) / nullif(previous_close, 0) * 100)::DOUBLE + 0, 0
) AS market_return
FROM matched
