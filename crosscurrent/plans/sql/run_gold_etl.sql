WITH days AS {{stored_days}}
SELECT * FROM {{gold_rows}}
