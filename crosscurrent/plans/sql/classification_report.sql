WITH counts AS {{binary_metrics}},
classes AS (
    SELECT model_run, class_name, if(hits = 0, 0, hits / calls) AS class_precision,
        if(hits = 0, 0, hits / support) AS class_recall,
        if(hits = 0, 0, 2 * hits / (calls + support)) AS f1, support
    FROM (
        SELECT model_run, 'Normal' AS class_name, tn AS hits, tn + fn AS calls, tn + fp AS support
        FROM counts
        UNION ALL SELECT model_run, 'Crash', tp, tp + fp, tp + fn FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_run, 'macro avg', avg(class_precision), avg(class_recall), avg(f1),
    sum(support)::BIGINT
FROM classes GROUP BY model_run
UNION ALL
SELECT model_run, 'weighted avg', weighted_avg(class_precision, support),
    weighted_avg(class_recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_run
