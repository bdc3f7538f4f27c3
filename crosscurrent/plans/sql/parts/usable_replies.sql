-- The model replies that can be evaluated, with the class that each predicts.
SELECT *, (probability > 0.5)::INT AS predicted
FROM holdout_scores
WHERE did_crash IN (0, 1) AND probability BETWEEN 0 AND 1
