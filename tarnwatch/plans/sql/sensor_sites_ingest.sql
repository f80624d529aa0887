WITH contents AS (
    SELECT file_id,
        [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> '' AND line[1] <> '#']
            AS lines
    FROM sensor_site_files
), split_lines AS (
    SELECT file_id, string_split(lines[1], chr(9)) AS names,
        string_split(unnest(lines[3:]), chr(9)) AS fields
    FROM contents
), named AS (
    SELECT file_id,
        fields[list_position(names, 'site_no')] AS site_code,
        nullif(fields[list_position(names, 'station_nm')], '') AS site_name,
        nullif(fields[list_position(names, 'site_tp_cd')], '') AS site_type,
        fields[list_position(names, 'dec_lat_va')] AS lat,
        fields[list_position(names, 'dec_long_va')] AS lon,
        regexp_full_match(lat, ${decimal_pattern}) AND abs(try_cast(lat AS DOUBLE)) <= 90
            AND regexp_full_match(lon, ${decimal_pattern}) AND abs(try_cast(lon AS DOUBLE)) <= 180
            AS located
    FROM split_lines
    WHERE len(fields) = len(names)
)
SELECT file_id, site_code, site_name, site_type,
    CASE WHEN located THEN lat::DOUBLE END AS latitude,
    CASE WHEN located THEN lon::DOUBLE END AS longitude
FROM named
WHERE site_code <> ''
