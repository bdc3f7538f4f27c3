-- Scores the relation "signals" with the fixed thresholds, taking a null as neutral.
WITH readings AS (
    SELECT *, coalesce(sentiment, 0) AS s, coalesce(market_return, 0) AS m, coalesce(vix, 20) AS v,
        -0.06e0 AS high, -0.45e0 AS low
    FROM signals
)
SELECT * FROM {{divergence_rule}}
