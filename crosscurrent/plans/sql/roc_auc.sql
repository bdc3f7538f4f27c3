WITH ranked AS (
    SELECT model_run, did_crash, avg(place) OVER (PARTITION BY model_run, probability) AS mean_place
    FROM (
        SELECT *, row_number() OVER (PARTITION BY model_run ORDER BY probability) AS place
        FROM {{usable_replies}}
    )
)
SELECT model_run, count(*) FILTER (did_crash = 1) AS crash_rows,
    count(*) FILTER (did_crash = 0) AS normal_rows,
    (sum(did_crash * mean_place) - crash_rows * (crash_rows + 1) / 2)
        / nullif(crash_rows * normal_rows, 0) AS auc,
    CASE WHEN auc > 0.9e0 THEN 'excellent' WHEN auc > 0.8e0 THEN 'good'
        WHEN auc > 0.7e0 THEN 'decent' END AS grade
FROM ranked
GROUP BY model_run
