-- Every coverage record with its status and the parameters that the models use.
WITH flat AS (
    SELECT survey_id, zip_code, coalesce(geolocation.state_code, 'Unknown') AS state_code,
        wqi.classification AS classification, wqi.parameter_count AS parameter_count,
        wqi.parameters IS NULL AS lacks_parameters,
        wqi.score AS actual_wqi, ml_predictions.regressor_wqi AS predicted_wqi,
        unnest(wqi.parameters)
    FROM coverage_results
), cleaned AS (
    SELECT survey_id, zip_code, state_code, classification, parameter_count, lacks_parameters,
        nullif(nullif(nullif(
            COLUMNS('_wqi|ph|dissolved_oxygen|temperature|nitrate|conductance'),
            'nan'), 'inf'), '-inf') AS '\0'
    FROM flat
)
SELECT *,
    CASE WHEN actual_wqi IS NULL OR actual_wqi = 0 THEN 'no_score'
        WHEN actual_wqi < 0 OR actual_wqi > 100 THEN 'bad_score'
        WHEN parameter_count IS NULL OR lacks_parameters THEN 'malformed'
        WHEN parameter_count < 6 THEN 'few_parameters'
        WHEN predicted_wqi IS NULL THEN 'no_prediction' ELSE 'usable'
    END AS status
FROM cleaned
