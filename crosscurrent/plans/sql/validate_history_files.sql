SELECT file_id, len(missing) = 0 AS is_valid,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, len(body) AS data_lines
FROM (
    SELECT *, list_filter(['date', 'sentiment', 'market_return', 'vix', 'close_price', 'did_crash'],
        lambda name: NOT list_contains(names, name)) AS missing
    FROM {{history_lines}}
)
