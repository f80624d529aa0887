WITH judged AS (
    SELECT DISTINCT *,
        regexp_full_match(latitude, ${decimal_pattern})
        AND regexp_full_match(longitude, ${decimal_pattern})
        AND abs(try_cast(latitude AS DOUBLE)) <= 90
        AND abs(try_cast(longitude AS DOUBLE)) <= 180 AS located
    FROM stations
)
SELECT site_id, nullif(site_name, '') AS site_name, nullif(site_type, '') AS site_type,
    CASE WHEN site_type IN ('Stream', 'Lake, Reservoir, Impoundment', 'Spring', 'Wetland')
            THEN 'surface'
        WHEN site_type IN ('Well', 'Subsurface') THEN 'groundwater'
        WHEN site_type IN ('Estuary', 'Ocean') THEN 'marine' ELSE 'other'
    END AS site_group,
    CASE WHEN located THEN latitude::DOUBLE END AS latitude,
    CASE WHEN located THEN longitude::DOUBLE END AS longitude,
    nullif(state_code, '') AS state_code, nullif(county_code, '') AS county_code
FROM judged
