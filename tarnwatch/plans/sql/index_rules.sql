-- The rows of `unscored`, which has the six parameters, with their scores, index and class.
WITH by_parameter AS (
    SELECT *,
        CASE WHEN ph < 0 OR ph > 14 THEN NULL
            WHEN abs(ph - 7) <= 0.5 + 1e-9 THEN 100 WHEN abs(ph - 7) <= 1 + 1e-9 THEN 90
            WHEN abs(ph - 7) <= 1.5 + 1e-9 THEN 70 WHEN abs(ph - 7) <= 2 + 1e-9 THEN 50
            WHEN ph IS NOT NULL THEN greatest(100 - 20 * abs(ph - 7), 0)
        END AS ph_score,
        CASE WHEN dissolved_oxygen < 0 THEN NULL
            WHEN dissolved_oxygen >= 9 - 1e-9 THEN 100 WHEN dissolved_oxygen >= 7 - 1e-9 THEN 85
            WHEN dissolved_oxygen >= 5 - 1e-9 THEN 60 WHEN dissolved_oxygen >= 3 - 1e-9 THEN 35
            WHEN dissolved_oxygen >= 1 - 1e-9 THEN 15 WHEN dissolved_oxygen IS NOT NULL THEN 5e0
        END AS dissolved_oxygen_score,
        CASE WHEN abs(temperature - 20) <= 5 + 1e-9 THEN 100
            WHEN abs(temperature - 20) <= 10 + 1e-9 THEN 80
            WHEN abs(temperature - 20) <= 15 + 1e-9 THEN 60
            WHEN abs(temperature - 20) <= 20 + 1e-9 THEN 40
            WHEN temperature IS NOT NULL THEN greatest(100 - 3 * abs(temperature - 20), 0)
        END AS temperature_score,
        CASE WHEN turbidity < 0 THEN NULL
            WHEN turbidity <= 5 + 1e-9 THEN 100 WHEN turbidity <= 25 + 1e-9 THEN 80
            WHEN turbidity <= 50 + 1e-9 THEN 60 WHEN turbidity <= 100 + 1e-9 THEN 40
            WHEN turbidity IS NOT NULL THEN greatest(90 - turbidity / 2, 0)
        END AS turbidity_score,
        CASE WHEN nitrate < 0 THEN NULL
            WHEN nitrate <= 1 + 1e-9 THEN 100 WHEN nitrate <= 5 + 1e-9 THEN 85
            WHEN nitrate <= 10 + 1e-9 THEN 70 WHEN nitrate <= 20 + 1e-9 THEN 40
            WHEN nitrate <= 50 + 1e-9 THEN 15 WHEN nitrate IS NOT NULL THEN 5e0
        END AS nitrate_score,
        CASE WHEN conductance < 0 THEN NULL
            WHEN conductance <= 500 + 1e-9 THEN 100 WHEN conductance <= 1000 + 1e-9 THEN 80
            WHEN conductance <= 1500 + 1e-9 THEN 60 WHEN conductance <= 2000 + 1e-9 THEN 40
            WHEN conductance IS NOT NULL THEN greatest(80 - conductance / 50, 0)
        END AS conductance_score,
        11 * (ph IS NOT NULL)::INT + 17 * (dissolved_oxygen IS NOT NULL)::INT
            + 10 * (temperature IS NOT NULL)::INT + 8 * (turbidity IS NOT NULL)::INT
            + 10 * (nitrate IS NOT NULL)::INT + 7 * (conductance IS NOT NULL)::INT AS weights
    FROM unscored
), weighed AS (
    SELECT *,
        (11 * coalesce(ph_score, 0) + 17 * coalesce(dissolved_oxygen_score, 0)
            + 10 * coalesce(temperature_score, 0) + 8 * coalesce(turbidity_score, 0)
            + 10 * coalesce(nitrate_score, 0) + 7 * coalesce(conductance_score, 0)
        ) / nullif(weights, 0) + 1e-9 AS reach
    FROM by_parameter
)
SELECT *,
    list_count([ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance])::INT
        AS n_params,
    round(reach, 2) AS wqi,
    CASE WHEN reach IS NULL THEN 'Unknown' WHEN reach >= 90 THEN 'Excellent'
        WHEN reach >= 70 THEN 'Good' WHEN reach >= 50 THEN 'Fair'
        WHEN reach >= 25 THEN 'Poor' ELSE 'Very Poor'
    END AS wqi_class,
    coalesce(round(reach, 2) >= 70, false) AS is_safe
FROM weighed
