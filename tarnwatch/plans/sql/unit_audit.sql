WITH both_sources AS (
    SELECT 'WQP' AS data_source, unit_code,
        if(characteristic_name = 'Temperature, water', 'temperature', 'nitrate') AS quantity
    FROM lab_results
    WHERE characteristic_name ILIKE '%nitrate%' OR characteristic_name = 'Temperature, water'
    UNION ALL
    SELECT 'USGS NWIS', unit_code, 'nitrate' FROM sensor_readings WHERE parameter_code = '99133'
), spelled AS (
    SELECT data_source, quantity,
        translate(regexp_replace(coalesce(unit_code, ''), '^[[:space:]]+|[[:space:]]+$$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS unit
    FROM both_sources
)
SELECT data_source, quantity, unit,
    CASE WHEN quantity = 'temperature' THEN
            CASE WHEN unit IN ('deg f', 'degf', 'far', 'fahrenheit', 'f') THEN 'converted'
                WHEN unit IN ('deg c', 'degc', 'cel', 'celsius', 'c') THEN 'standard'
                ELSE 'unrecognised'
            END
        WHEN data_source = 'WQP' AND unit LIKE '%umol%' THEN 'converted'
        WHEN unit LIKE '%as n%' THEN 'standard'
        WHEN unit LIKE '%no3%' THEN if(data_source = 'WQP', 'converted', 'suspect')
        ELSE 'unrecognised'
    END AS handling,
    count(*) AS n_rows
FROM spelled
GROUP BY ALL
