-- The core features of those rows of `candidates` (id, sample_year, parameters) that can be scored.
SELECT id, sample_year, ph, dissolved_oxygen, temperature, nitrate, conductance,
    ${shared_features},
    dissolved_oxygen / nullif(temperature + 1, 0) AS do_temp_ratio,
    (conductance < 200)::INT AS conductance_low,
    (conductance >= 200 AND conductance < 800)::INT AS conductance_medium,
    (conductance >= 800)::INT AS conductance_high,
    coalesce(nitrate, 0) / 50 * (1 - coalesce(dissolved_oxygen, 10) / 10) AS pollution_stress,
    coalesce(abs(temperature - 15) / 15, 0) AS temp_stress
FROM candidates
WHERE sample_year IS NOT NULL
    AND greatest(0, -ph, ph - 14, -dissolved_oxygen, dissolved_oxygen - 15, -2 - temperature,
        temperature - 40, -nitrate, nitrate - 50, -conductance, conductance - 5000) = 0
