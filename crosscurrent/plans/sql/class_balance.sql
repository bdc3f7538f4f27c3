WITH counts AS (
    SELECT coalesce(sides.split, 'all') AS split, did_crash, count(*) AS row_count
    FROM {{chronological_split}} sides
    GROUP BY did_crash, ROLLUP (sides.split)
)
SELECT *, row_count / sum(row_count) OVER side AS row_share,
    CASE WHEN split = 'train'
        THEN if(did_crash = 0, 1, (sum(row_count) OVER side - row_count) / row_count)
    END AS class_weight
FROM counts
WINDOW side AS (PARTITION BY split)
