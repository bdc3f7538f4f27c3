-- Every stored day with all features and labels.
WITH days AS {{stored_days}}
SELECT * FROM {{day_features}}
