SELECT model_run, cutoff_pct,
    count(*) FILTER (did_crash = 0 AND probability <= cutoff_pct / 100) AS tn,
    count(*) FILTER (did_crash = 0 AND probability > cutoff_pct / 100) AS fp,
    count(*) FILTER (did_crash = 1 AND probability <= cutoff_pct / 100) AS fn,
    count(*) FILTER (did_crash = 1 AND probability > cutoff_pct / 100) AS tp,
    if(tp = 0, 0, tp / (tp + fp)) AS crash_precision,
    if(tp = 0, 0, tp / (tp + fn)) AS crash_recall,
    if(fp = 0, 0, fp / (fp + tn)) AS false_positive_rate
FROM (SELECT *, unnest(range(101))::INT AS cutoff_pct FROM {{usable_replies}})
GROUP BY model_run, cutoff_pct
