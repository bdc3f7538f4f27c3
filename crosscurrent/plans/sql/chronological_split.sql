SELECT series_id, metric_date,
    row_number() OVER (PARTITION BY series_id ORDER BY metric_date)::INT AS row_no,
    did_crash,
    if(row_no <= count(*) OVER (PARTITION BY series_id) * 4 // 5, 'train', 'test') AS split
FROM {{run_gold_etl}}
