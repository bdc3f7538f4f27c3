SELECT model_run,
    count(*) FILTER (did_crash = 0 AND predicted = 0) AS tn,
    count(*) FILTER (did_crash = 0 AND predicted = 1) AS fp,
    count(*) FILTER (did_crash = 1 AND predicted = 0) AS fn,
    count(*) FILTER (did_crash = 1 AND predicted = 1) AS tp,
    (tn + tp) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS crash_precision,
    if(tp = 0, 0, tp / (tp + fn)) AS crash_recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    if(fp = 0, 0, fp / (fp + tn)) AS false_positive_rate,
    if(fn = 0, 0, fn / (fn + tp)) AS miss_rate
FROM {{usable_replies}}
GROUP BY model_run
