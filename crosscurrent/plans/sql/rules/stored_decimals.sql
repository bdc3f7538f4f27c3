-- Rounds the numbers of the relation "unrounded" to the decimals in which they are stored.
SELECT * REPLACE (
    printf('%.4f', sentiment)::DECIMAL(12, 4) AS sentiment,
    printf('%.4f', market_return)::DECIMAL(12, 4) AS market_return,
    printf('%.2f', vix)::DECIMAL(8, 2) AS vix,
    printf('%.4f', divergence_magnitude)::DECIMAL(12, 4) AS divergence_magnitude)
FROM unrounded
