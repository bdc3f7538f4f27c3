-- Thresholds for each row of the relation "samples", from its sorted list "sentiments".
SELECT * EXCLUDE (sentiments),
    coalesce(len(sentiments), 0) AS day_count,
    day_count >= 10 AS calibrated,
    if(calibrated, greatest(sentiments[day_count * 9 // 10 + 1], -0.15e0), 0e0) AS sentiment_high,
    if(calibrated, least(sentiments[day_count // 10 + 1], -0.45e0), -0.5e0) AS sentiment_low
FROM samples
