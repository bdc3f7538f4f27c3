SELECT day.series_id, metric_date,
    CASE WHEN metric_date - reading.obs_date <= 7 THEN reading.obs_date END AS obs_date,
    if(metric_date - reading.obs_date <= 7, reading.vix, 20) AS vix
FROM {{weekdays}} day
ASOF LEFT JOIN {{parse_observations}} reading
    ON day.series_id = reading.series_id AND metric_date >= reading.obs_date
