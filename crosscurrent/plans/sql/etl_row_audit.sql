SELECT series_id, count(*) AS rows_in, count(did_crash) AS rows_out,
    rows_in - rows_out AS rows_dropped,
    count(*) FILTER (did_crash = 1) AS crash_rows,
    count(*) FILTER (did_crash = 0) AS normal_rows,
    count(*) FILTER (crash_severity = 'severe') AS severe_rows,
    100 * crash_rows / nullif(rows_out, 0) AS crash_pct
FROM {{stored_days}} LEFT JOIN {{run_gold_etl}} USING (series_id, metric_date)
GROUP BY series_id
