-- The relation "stored" with its decimals as doubles.
SELECT * REPLACE (
    sentiment::VARCHAR::DOUBLE AS sentiment, market_return::VARCHAR::DOUBLE AS market_return,
    vix::VARCHAR::DOUBLE AS vix, divergence_magnitude::VARCHAR::DOUBLE AS divergence_magnitude)
FROM stored
