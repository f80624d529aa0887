SELECT sample_id, ph_score, dissolved_oxygen_score, temperature_score, turbidity_score,
    nitrate_score, conductance_score,
    CASE WHEN dissolved_oxygen_score IS NULL OR oxygen_saturation IS NULL
            THEN dissolved_oxygen_score
        WHEN oxygen_saturation >= 90 - 1e-9 THEN 100 WHEN oxygen_saturation >= 70 - 1e-9 THEN 85
        WHEN oxygen_saturation >= 50 - 1e-9 THEN 60 WHEN oxygen_saturation >= 30 - 1e-9 THEN 35
        ELSE 15
    END AS saturation_score
FROM (${scored_samples})
