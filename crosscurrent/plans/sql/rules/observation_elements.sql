-- One row per dated observation in the JSON "reply" of each row of the relation "replies".
SELECT * EXCLUDE (element), try_cast(element ->> 'date' AS DATE) AS obs_date,
    element ->> 'value' AS text
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element,
        generate_subscripts(elements, 1) AS place
    FROM (
        SELECT * EXCLUDE (reply),
            json_extract(if(json_valid(reply), reply, NULL), '$.observations[*]') AS elements
        FROM replies
    )
)
WHERE regexp_full_match(element ->> 'date', '\d{4}-\d{2}-\d{2}') AND obs_date IS NOT NULL
