WITH complete AS (
    SELECT * EXCLUDE (unit_code)
    FROM waterbody_records
    WHERE isfinite(mean_value) AND COLUMNS(* EXCLUDE (unit_code)) IS NOT NULL
        AND NOT isnan(COLUMNS(
            * EXCLUDE (water_body_id, determinand_code, unit_code, country, category)))
        AND determinand_code IN ('EEA_3152-01-0', 'EEA_3133-01-5', 'EEA_3121-01-5',
            'CAS_14797-55-8', 'EEA_3142-01-6')
), versions AS (
    SELECT * EXCLUDE (determinand_code, mean_value),
        avg(mean_value) FILTER (determinand_code = 'EEA_3152-01-0') AS ph,
        avg(mean_value) FILTER (determinand_code = 'EEA_3133-01-5') AS dissolved_oxygen,
        avg(mean_value) FILTER (determinand_code = 'EEA_3121-01-5') AS temperature,
        avg(mean_value) FILTER (determinand_code = 'CAS_14797-55-8') * 0.2258 AS nitrate,
        avg(mean_value) FILTER (determinand_code = 'EEA_3142-01-6') AS conductance
    FROM complete
    GROUP BY ALL
)
SELECT water_body_id, sample_year, country, category, population_density, gdp,
    ph, dissolved_oxygen, temperature, nitrate, conductance
FROM versions
QUALIFY row_number() OVER (PARTITION BY water_body_id, sample_year ORDER BY versions) = 1
