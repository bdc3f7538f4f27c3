WITH lines AS (
    SELECT file_id, generate_subscripts(body, 1)::INT AS line_no, series_id, names,
        string_split(unnest(body), ',') AS cells
    FROM {{history_lines}} JOIN {{validate_history_files}} USING (file_id)
    WHERE is_valid
),
texts AS (
    SELECT file_id, line_no, series_id, name, trim(cells[list_position(names, name)], ' ') AS cell,
        cell AS text
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM lines)
)
SELECT file_id, line_no, series_id,
    max(try_cast(cell AS DATE)) FILTER (name = 'date' AND cell SIMILAR TO '\d{4}-\d\d-\d\d')
        AS metric_date,
    max(number) FILTER (name = 'sentiment') AS sentiment,
    max(number) FILTER (name = 'market_return') AS market_return,
    max(number) FILTER (name = 'vix') AS vix,
    max(number) FILTER (name = 'close_price') AS close_price,
    max(lower(cell) IN ('true', '1'))
        FILTER (name = 'did_crash' AND lower(cell) IN ('true', '1', 'false', '0')) AS did_crash
FROM {{finite_number}}
GROUP BY file_id, line_no, series_id
HAVING metric_date IS NOT NULL
