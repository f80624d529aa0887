WITH points AS (
    SELECT DISTINCT site_code, parameter_code, measured_at, local_date, reading
    FROM (${sensor_json_ingest})
    WHERE reading <> -999999
), sensor_readings AS (
    SELECT site_code, parameter_code, reading, local_date::TIMESTAMP AS measured_at FROM points
)
FROM (${stream_daily_index})
