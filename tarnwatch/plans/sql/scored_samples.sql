-- The field samples with finite numbers only, and with their scores and index.
WITH unscored AS (
    SELECT sample_id, coalesce(state_code, 'Unknown') AS state_code, sample_date, nitrate_unit,
        nullif(nullif(nullif(
            COLUMNS(* EXCLUDE (sample_id, zip_code, state_code, sample_date, nitrate_unit)),
            'nan'), 'inf'), '-inf') AS '\0'
    FROM water_samples
)
FROM (${index_rules})
