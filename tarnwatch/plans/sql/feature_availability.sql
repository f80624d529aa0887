WITH gaps AS (
    SELECT state_code,
        [if(ph IS NULL, 'ph', ''), if(dissolved_oxygen IS NULL, 'dissolved_oxygen', ''),
            if(temperature IS NULL, 'temperature', ''), if(nitrate IS NULL, 'nitrate', ''),
            if(conductance IS NULL, 'conductance', '')] AS lacking,
        unnest(['sample_year', 'years_since_1991', 'decade', 'is_1990s', 'is_2000s', 'is_2010s',
            'ph', 'dissolved_oxygen', 'temperature', 'nitrate', 'conductance',
            'ph_deviation_from_7', 'do_temp_ratio', 'conductance_low', 'conductance_medium',
            'conductance_high', 'pollution_stress', 'temp_stress']) AS feature
    FROM (${scored_samples})
    SEMI JOIN (${inference_features}) USING (sample_id)
), traced AS (
    SELECT *,
        CASE WHEN regexp_matches(feature, 'year|decade|^is_') THEN NULL
            WHEN feature = 'ph_deviation_from_7' THEN ['ph']
            WHEN feature = 'do_temp_ratio' THEN ['dissolved_oxygen', 'temperature']
            WHEN feature LIKE 'conductance%' THEN ['conductance']
            WHEN feature = 'pollution_stress' THEN ['nitrate', 'dissolved_oxygen']
            WHEN feature = 'temp_stress' THEN ['temperature'] ELSE [feature]
        END AS made_from
    FROM gaps
), counted AS (
    SELECT state_code, feature,
        CASE WHEN made_from IS NULL THEN 'partial'
            WHEN list_has_any(made_from, lacking) THEN 'imputed' ELSE 'available'
        END AS availability,
        CASE WHEN made_from IS NULL THEN 'temporal'
            WHEN made_from = [feature] THEN 'measured' ELSE 'derived'
        END AS feature_group,
        count(*) AS n_samples
    FROM traced
    GROUP BY ALL
)
SELECT *, 100 * n_samples / sum(n_samples) OVER (PARTITION BY state_code, feature) AS share_pct
FROM counted
