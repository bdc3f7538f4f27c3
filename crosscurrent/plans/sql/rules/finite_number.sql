-- Adds "number" to the relation "texts": its "text" as a finite decimal number, else null.
SELECT * EXCLUDE (text),
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM texts
