SELECT date_trunc('month', metric_date)::DATE AS month_start,
    count(*) FILTER (market_return < -2 AND did_crash = 1) AS both_labels,
    count(*) FILTER (market_return < -2 AND did_crash = 0) AS same_day_only,
    count(*) FILTER (market_return >= -2 AND did_crash = 1) AS forward_only,
    count(*) FILTER (market_return >= -2 AND did_crash = 0) AS neither_label
FROM {{stored_features}}
WHERE market_return IS NOT NULL AND horizon_rows = 7
GROUP BY month_start
