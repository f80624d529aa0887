WITH training AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (water_body_id, wqi, wqi_class, is_safe))::DOUBLE
        FROM (${training_table_core})
    ) UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(*)))
), medians AS (
    SELECT feature, coalesce(median(given), 0) AS fill FROM training GROUP BY feature
), learned AS (
    SELECT feature, fill, avg(coalesce(given, fill)) AS centre,
        stddev_pop(coalesce(given, fill)) AS spread
    FROM training
    JOIN medians USING (feature)
    GROUP BY ALL
), scaled AS (
    SELECT sample_id, feature,
        (coalesce(given, fill, 0) - coalesce(centre, 0)) / if(spread >= 1e-9, spread, 1) AS figure
    FROM (
        FROM (SELECT sample_id, COLUMNS(* EXCLUDE (sample_id))::DOUBLE FROM (${inference_features}))
        UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(* EXCLUDE (sample_id))))
    )
    LEFT JOIN learned USING (feature)
)
FROM scaled
PIVOT (first(figure) FOR feature IN (
    'sample_year', 'ph', 'dissolved_oxygen', 'temperature', 'nitrate', 'conductance',
    'years_since_1991', 'decade', 'is_1990s', 'is_2000s', 'is_2010s', 'ph_deviation_from_7',
    'do_temp_ratio', 'conductance_low', 'conductance_medium', 'conductance_high',
    'pollution_stress', 'temp_stress'
))
