WITH parts AS (
    SELECT sample_id, weights,
        unnest(['ph', 'dissolved_oxygen', 'temperature', 'turbidity', 'nitrate', 'conductance'])
            AS parameter,
        unnest([ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance])
            AS measured_value,
        unnest(['', 'mg/L', 'C', 'NTU', 'mg/L as N', 'uS/cm']) AS unit,
        unnest([ph_score, dissolved_oxygen_score, temperature_score, turbidity_score,
            nitrate_score, conductance_score]) AS score,
        unnest([11, 17, 10, 8, 10, 7]) AS weight
    FROM (${scored_samples})
)
SELECT sample_id, parameter, measured_value, unit, score,
    CASE WHEN score IS NULL THEN 'Unknown' WHEN score >= 90 - 1e-9 THEN 'Excellent'
        WHEN score >= 70 - 1e-9 THEN 'Good' WHEN score >= 50 - 1e-9 THEN 'Fair'
        WHEN score >= 25 - 1e-9 THEN 'Poor' ELSE 'Very Poor'
    END AS status,
    weight / weights AS weight_share
FROM parts
WHERE measured_value IS NOT NULL
