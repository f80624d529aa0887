SELECT *
FROM (FROM zip_places QUALIFY is_override = max(is_override) OVER (PARTITION BY zip_code))
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
