WITH replies AS (SELECT DISTINCT poll_id, polled_at, vix_json AS reply FROM polls),
newest AS (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY obs_date DESC, place) AS recency
    FROM {{observation_elements}}
    WHERE obs_date >= polled_at::DATE - 7
),
texts AS (
    SELECT poll_id, obs_date, text
    FROM newest
    WHERE recency <= 10 AND text IS DISTINCT FROM '.'
    QUALIFY recency = min(recency) OVER (PARTITION BY poll_id)
)
SELECT poll_id, CASE WHEN number IS NOT NULL THEN obs_date END AS obs_date,
    coalesce(number, 20) AS vix, number IS NULL AS vix_missing
FROM replies LEFT JOIN {{finite_number}} USING (poll_id)
