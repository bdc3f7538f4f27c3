-- Scores the relation "readings": signals s, m and v, and sentiment thresholds high and low.
SELECT * EXCLUDE (s, m, v, high, low),
    anomaly_score >= 50 AS is_anomaly,
    CASE WHEN anomaly_score >= 70 THEN 'HIGH' WHEN anomaly_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    printf('%.2f', abs(s - m))::DOUBLE AS divergence_magnitude
FROM (
    SELECT *,
        CASE WHEN s > high AND m < -0.5 THEN 'positive_news_negative_market'
            WHEN s < low AND m > 0.5 THEN 'negative_news_positive_market'
            WHEN abs(s - m) > 1.5 AND v > 20 THEN 'moderate_divergence_with_stress'
            WHEN v > 35 THEN 'panic_level_vix'
            WHEN v > 25 THEN 'high_vix'
            ELSE 'none' END AS divergence_type,
        least(100,
            CASE divergence_type WHEN 'positive_news_negative_market' THEN 50
                WHEN 'negative_news_positive_market' THEN 40
                WHEN 'moderate_divergence_with_stress' THEN 35 ELSE 0 END
            + if(v > 20, 15, 0) + if(v > 25, 15, 0) + if(v > 35, 20, 0)
            + if(abs(s - m) > 2.5, 20, 0)) AS anomaly_score
    FROM readings
)
