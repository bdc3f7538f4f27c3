WITH listed AS (
    SELECT DISTINCT poll_id, list_filter(
        json_extract(if(json_valid(chart_json), chart_json, NULL),
            '$.chart.result[0].indicators.quote[0].close[*]'),
        lambda item: json_type(item) <> 'NULL') AS items
    FROM polls
),
numeric AS (
    SELECT poll_id, if(
        list_bool_and([json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT') FOR item IN items]),
        [try_cast(item AS DOUBLE) FOR item IN items], []) AS closes,
        len(closes) < 2 OR closes[-2] = 0 AS price_missing
    FROM listed
)
SELECT poll_id, len(closes)::INT AS close_count,
    if(price_missing, 0, printf('%.2f', (closes[-1] - closes[-2]) / closes[-2] * 100)::DOUBLE + 0)
        AS market_return,
    if(price_missing, 0, printf('%.2f', closes[-1])::DOUBLE) AS close_price,
    price_missing
FROM numeric
