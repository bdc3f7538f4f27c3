SELECT score_id, coalesce(p > 0.5, false) AS crash_predicted,
    CASE WHEN p IS NULL THEN 'unavailable' WHEN p > 0.7e0 OR p < 0.3e0 THEN 'high' ELSE 'medium' END
        AS confidence,
    coalesce(printf('%.1f%%', p * 100), 'N/A') AS probability_text
FROM (SELECT *, CASE WHEN probability BETWEEN 0 AND 1 THEN probability END AS p FROM holdout_scores)
