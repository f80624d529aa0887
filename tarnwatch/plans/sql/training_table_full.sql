WITH labelled AS (
    SELECT wide.*, wqi
    FROM (${waterbody_wide}) AS wide
    JOIN (${training_table_core}) USING (water_body_id, sample_year)
), largest AS (
    SELECT country FROM labelled GROUP BY country ORDER BY count(*) DESC, country LIMIT 10
), flagged AS (
    SELECT *, if(country IN (FROM largest), country, 'Other') AS country_group,
        count(*) OVER () AS n,
        if(20 * count(ph) OVER () > n, (ph IS NULL)::INT, NULL) AS ph_missing,
        if(20 * count(dissolved_oxygen) OVER () > n, (dissolved_oxygen IS NULL)::INT, NULL)
            AS dissolved_oxygen_missing,
        if(20 * count(temperature) OVER () > n, (temperature IS NULL)::INT, NULL)
            AS temperature_missing,
        if(20 * count(nitrate) OVER () > n, (nitrate IS NULL)::INT, NULL) AS nitrate_missing,
        if(20 * count(conductance) OVER () > n, (conductance IS NULL)::INT, NULL)
            AS conductance_missing
    FROM labelled
), listed AS (
    SELECT *, list_sort(list(DISTINCT category) OVER ()) AS categories,
        list_sort(list(DISTINCT country_group) OVER ()) AS country_groups
    FROM flagged
)
SELECT water_body_id, sample_year, wqi, category,
    CASE WHEN nitrate <= 5 THEN 'low' WHEN nitrate <= 10 THEN 'moderate'
        WHEN nitrate <= 20 THEN 'high' WHEN nitrate > 20 THEN 'very_high'
    END AS nitrate_level,
    COLUMNS('_missing'),
    coalesce(1 - ph_missing, 0) + coalesce(1 - dissolved_oxygen_missing, 0)
        + coalesce(1 - temperature_missing, 0) + coalesce(1 - nitrate_missing, 0)
        + coalesce(1 - conductance_missing, 0) AS n_params_available,
    country_group,
    [(name = category)::INT FOR name IN categories]
        || [(name = country_group)::INT FOR name IN country_groups] AS indicators,
    gdp / nullif(population_density + 1, 0) AS gdp_per_capita_proxy
FROM listed
