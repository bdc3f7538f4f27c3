-- Reduces the relation "tones" to one sentiment per value of all its columns other than "tone".
SELECT * EXCLUDE (total),
    CASE WHEN tone_count = 0 THEN 0::DOUBLE ELSE
        printf('%.2f', greatest(-10, least(10, total::DOUBLE / (tone_count * 1e9))))::DOUBLE + 0
    END AS sentiment
FROM (
    SELECT * EXCLUDE (tone), count(*) AS row_count, count(tone) AS tone_count,
        sum((tone * 1e9)::BIGINT) AS total
    FROM tones
    GROUP BY ALL
)
