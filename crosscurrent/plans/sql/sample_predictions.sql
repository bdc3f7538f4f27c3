SELECT model_run,
    row_number() OVER (PARTITION BY model_run ORDER BY score_id)::INT - 1 AS sample_no,
    score_id, did_crash, probability, predicted, predicted = did_crash AS correct
FROM {{usable_replies}}
QUALIFY sample_no < 10
