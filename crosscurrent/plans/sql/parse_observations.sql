WITH replies AS (SELECT series_id, payload_id, json_text AS reply FROM vix_payloads),
texts AS {{observation_elements}}
SELECT series_id, obs_date, number AS vix
FROM {{finite_number}}
WHERE obs_date >= DATE '2023-01-01' AND number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date ORDER BY payload_id DESC, place DESC) = 1
