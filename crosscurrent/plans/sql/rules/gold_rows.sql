-- The gold training set of the scored days in the relation "days".
SELECT * EXCLUDE (horizon_rows, forward_drop) FROM {{day_features}} WHERE COLUMNS(*) IS NOT NULL
