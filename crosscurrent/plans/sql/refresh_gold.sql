WITH days AS {{merged_days}}
SELECT * FROM {{gold_rows}}
