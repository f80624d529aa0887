WITH documents AS (
    SELECT response_id,
        CASE WHEN json_valid(body) THEN json_extract(body, '$$.value.timeSeries[*]') END AS entries
    FROM sensor_responses
), series AS (
    SELECT response_id, generate_subscripts(entries, 1) AS series_no, unnest(entries) AS entry
    FROM documents
), blocks AS (
    SELECT response_id, series_no,
        entry ->> '/sourceInfo/siteCode/0/value' AS site_code,
        entry ->> '/sourceInfo/siteName' AS site_name,
        entry ->> '/variable/variableCode/0/value' AS parameter_code,
        entry ->> '/variable/variableDescription' AS parameter_name,
        entry ->> '/variable/unit/unitCode' AS unit_code,
        json_extract(entry, '$$.values[0].value[*]') AS block
    FROM series
), points AS (
    SELECT * EXCLUDE (block), generate_subscripts(block, 1) AS point_no, unnest(block) AS point
    FROM blocks
)
SELECT response_id, series_no::INT AS series_no, point_no::INT AS point_no, site_code, site_name,
    parameter_code, parameter_name, unit_code,
    try_cast(point ->> 'dateTime' AS TIMESTAMPTZ) AS measured_at,
    CASE WHEN measured_at IS NOT NULL THEN left(point ->> 'dateTime', 10)::DATE END AS local_date,
    CASE WHEN regexp_full_match(point ->> 'value', ${decimal_pattern})
        THEN (point ->> 'value')::DOUBLE
    END AS reading,
    coalesce((point -> 'qualifiers')::VARCHAR[], []) AS qualifiers
FROM points
