WITH unscored AS (
    SELECT *, NULL::DOUBLE AS turbidity
    FROM (${waterbody_wide})
    WHERE greatest(-ph, ph - 14, -dissolved_oxygen, dissolved_oxygen - 15, -5 - temperature,
        temperature - 40, -nitrate, nitrate - 50, -conductance, conductance - 3000) <= 1e-9
)
SELECT water_body_id, sample_year, ph, dissolved_oxygen, temperature, nitrate, conductance,
    ${shared_features},
    if(abs(temperature + 1) <= 1e-9, NULL, dissolved_oxygen / (temperature + 1)) AS do_temp_ratio,
    if(conductance + 1e-9 < 200, 1, 0) AS conductance_low,
    if(conductance + 1e-9 >= 200 AND conductance + 1e-9 < 800, 1, 0) AS conductance_medium,
    if(conductance + 1e-9 >= 800, 1, 0) AS conductance_high,
    coalesce(nitrate, 0) / 50 * (1 - coalesce(dissolved_oxygen, 10) / 10) AS pollution_stress,
    abs(temperature - 15) / 15 AS temp_stress,
    wqi, wqi_class, is_safe
FROM (${index_rules})
