WITH searches AS (
    SELECT zip_code AS id, state_code, latitude, longitude, false AS include_groundwater,
        DATE '2020-01-02' AS start_date, DATE '2024-12-31' AS end_date,
        unnest([1, 2]) AS step, unnest([45e0, 67.5e0]) AS radius_miles
    FROM (${zip_gazetteer_merge})
    WHERE zip_code IN (SELECT zip_code FROM (${request_validation}))
), unscored AS (
    SELECT id, step, data_source, sample_date, min(site_id) AS site_id, ${parameter_medians}
    FROM (${measurements_of_searches})
    GROUP BY id, step, data_source, sample_date
)
SELECT id AS zip_code, sample_date, state_code, site_id,
    ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance, wqi, wqi_class, is_safe,
    data_source, radius_miles, step = 2 AS auto_adjusted
FROM (${index_rules})
JOIN searches USING (id, step)
WHERE n_params >= 3
QUALIFY step = min(step) OVER (PARTITION BY id)
