WITH judged AS (
    SELECT request_id, code, latitude, longitude, place_name, state_code,
        CASE WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'bad_dates'
            WHEN radius_miles IS NULL OR NOT isfinite(radius_miles) OR radius_miles <= 0
                THEN 'bad_radius'
            WHEN code IS NULL OR NOT regexp_full_match(code, '[0-9]{5}') THEN 'bad_zip'
            WHEN latitude IS NULL THEN 'unknown_zip' ELSE 'ok'
        END AS status
    FROM (
        SELECT *, regexp_replace(zip_code, '^[[:space:]]+|[[:space:]]+$$', '', 'g') AS code
        FROM search_requests
    )
    LEFT JOIN (${zip_gazetteer_merge}) AS places ON places.zip_code = code
)
SELECT request_id, code AS zip_code, status,
    if(status = 'ok', COLUMNS('latitude|longitude|place_name|state_code'), NULL) AS '\0'
FROM judged
