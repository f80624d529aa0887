WITH parsed AS (
    SELECT result_id, site_id, sample_date, characteristic_name,
        CASE characteristic_name WHEN 'pH' THEN 'ph'
            WHEN 'Dissolved oxygen (DO)' THEN 'dissolved_oxygen'
            WHEN 'Temperature, water' THEN 'temperature' WHEN 'Turbidity' THEN 'turbidity'
            WHEN 'Nitrate' THEN 'nitrate' WHEN 'Specific conductance' THEN 'conductance'
        END AS parameter,
        CASE WHEN regexp_full_match(result_value, ${decimal_pattern})
            AND isfinite(try_cast(result_value AS DOUBLE)) THEN result_value::DOUBLE
        END AS number,
        nullif(unit_code, '') AS unit
    FROM lab_results
    WHERE sample_media = 'Water' AND site_id <> '' AND sample_date IS NOT NULL
        AND characteristic_name <> ''
), judged AS (
    SELECT *,
        CASE WHEN number IS NULL OR characteristic_name NOT ILIKE '%nitrate%' THEN NULL
            WHEN unit ILIKE '%umol%' THEN 0.0140067e0
            WHEN unit ILIKE '%no3%' AND unit NOT ILIKE '%as n%' THEN 0.2258e0
        END AS factor,
        number IS NOT NULL AND parameter = 'temperature' AND regexp_full_match(
            lower(unit), '[[:space:]]*(deg f|degf|far|fahrenheit|f)[[:space:]]*') AS fahrenheit
    FROM parsed
)
SELECT result_id, site_id, sample_date, characteristic_name, parameter,
    CASE WHEN fahrenheit THEN (number - 32) * 5 / 9 ELSE number * coalesce(factor, 1) END
        AS measured_value,
    CASE WHEN fahrenheit THEN 'deg C' WHEN factor IS NOT NULL THEN 'mg/L as N' ELSE unit END
        AS unit_code
FROM judged
