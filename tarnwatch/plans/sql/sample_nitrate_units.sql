WITH handled AS (
    SELECT *,
        CASE WHEN nitrate IS NULL THEN 'no_value' WHEN nitrate_unit IS NULL THEN 'no_unit'
            WHEN nitrate_unit ILIKE '%as n%' THEN 'standard'
            WHEN nitrate_unit ILIKE '%no3%' THEN 'converted' ELSE 'unexpected'
        END AS handling
    FROM (${scored_samples})
)
SELECT sample_id, if(handling = 'converted', nitrate * 0.2258, nitrate) AS nitrate_as_n, handling
FROM handled
