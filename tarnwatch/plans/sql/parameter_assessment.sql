SELECT sample_id, parameter,
    CASE parameter
        WHEN 'ph' THEN CASE WHEN v BETWEEN 6.8 AND 7.5 THEN 'excellent'
            WHEN v BETWEEN 6.5 AND 8.5 THEN 'good'
            WHEN v BETWEEN 6 AND 9 THEN 'concerning' ELSE 'poor' END
        WHEN 'dissolved_oxygen' THEN CASE WHEN v >= 8 THEN 'excellent' WHEN v >= 6 THEN 'good'
            WHEN v >= 4 THEN 'concerning' ELSE 'poor' END
        WHEN 'temperature' THEN CASE WHEN v BETWEEN 10 AND 20 THEN 'excellent'
            WHEN v BETWEEN 5 AND 25 THEN 'good' ELSE 'concerning' END
        WHEN 'turbidity' THEN CASE WHEN v < 1 THEN 'excellent' WHEN v < 5 THEN 'good'
            WHEN v < 10 THEN 'concerning' ELSE 'poor' END
        WHEN 'nitrate' THEN CASE WHEN v < 5 THEN 'excellent' WHEN v < 10 THEN 'good'
            WHEN v = 10 THEN 'concerning' ELSE 'poor' END
        ELSE CASE WHEN v BETWEEN 150 AND 500 THEN 'excellent'
            WHEN v BETWEEN 50 AND 800 THEN 'good' ELSE 'concerning' END
    END AS rating
FROM (SELECT *, measured_value AS v FROM (${parameter_breakdown}))
