WITH newest AS (
    SELECT file_path, parts[1] AS models_dir, split_part(parts[-1], '_', 1) AS kind,
        nullif(cv_score, 'nan') AS score,
        feature_names IS NOT DISTINCT FROM [
            'sample_year', 'ph', 'dissolved_oxygen', 'temperature', 'nitrate', 'conductance',
            'years_since_1991', 'decade', 'is_1990s', 'is_2000s', 'is_2010s',
            'ph_deviation_from_7', 'do_temp_ratio', 'conductance_low', 'conductance_medium',
            'conductance_high', 'pollution_stress', 'temp_stress'] AS fits
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM model_files)
    WHERE (len(parts) = 2 OR len(parts) = 3 AND parts[2] = 'production') AND parts[1] <> ''
        AND (starts_with(parts[-1], 'classifier_') OR starts_with(parts[-1], 'regressor_'))
        AND ends_with(parts[-1], '.model')
    QUALIFY row_number() OVER (
        PARTITION BY models_dir, kind ORDER BY len(parts) DESC, parts[-1] DESC) = 1
)
SELECT models_dir,
    max(file_path) FILTER (kind = 'classifier') AS classifier_path,
    max(file_path) FILTER (kind = 'regressor') AS regressor_path,
    CASE WHEN count(*) < 2 THEN 'incomplete' WHEN bool_and(fits) THEN 'ready'
        ELSE 'schema_mismatch'
    END AS status,
    count(*) FILTER (score >= if(kind = 'classifier', 0.70, 0.60)) = 2 AS gates_passed
FROM newest
GROUP BY models_dir
