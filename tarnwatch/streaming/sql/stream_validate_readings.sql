SELECT site_code, measured_at, parameter, if(isfinite(reading), reading, NULL) AS reading,
    CASE WHEN parameter IS NULL THEN 'unmapped'
        WHEN site_code IS NULL OR measured_at IS NULL OR reading IS NULL OR NOT isfinite(reading)
            THEN 'incomplete'
        WHEN reading < low OR reading > high THEN 'out_of_range' ELSE 'accepted'
    END AS status
FROM sensor_readings
LEFT JOIN (
    VALUES ('00400', 'ph', 0, 14), ('00300', 'dissolved_oxygen', 0, 20),
        ('00010', 'temperature', -5, 45), ('63680', 'turbidity', 0, 1000),
        ('99133', 'nitrate', 0, 100), ('00095', 'conductance', 0, 5000)
) AS limits (parameter_code, parameter, low, high) USING (parameter_code)
