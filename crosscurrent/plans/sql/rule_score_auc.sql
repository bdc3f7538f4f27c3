WITH gold AS {{run_gold_etl}},
beaten AS (
    SELECT series_id, did_crash,
        sum(1 - did_crash) OVER (PARTITION BY series_id ORDER BY anomaly_score)
            - sum(1 - did_crash) OVER (PARTITION BY series_id, anomaly_score) / 2 AS by_score,
        sum(1 - did_crash) OVER (PARTITION BY series_id ORDER BY vix)
            - sum(1 - did_crash) OVER (PARTITION BY series_id, vix) / 2 AS by_vix
    FROM gold
)
SELECT series_id, count(*) FILTER (did_crash = 1) AS crash_rows,
    count(*) FILTER (did_crash = 0) AS normal_rows,
    sum(did_crash * by_score) / nullif(crash_rows * normal_rows, 0) AS score_auc,
    sum(did_crash * by_vix) / nullif(crash_rows * normal_rows, 0) AS vix_auc
FROM beaten
GROUP BY series_id
