-- The sensor sites in the box of each row of `searches`.
SELECT DISTINCT id, step, site_code AS site_id
FROM (
    SELECT *, radius_miles / 69 AS high, radius_miles / (69 * abs(cos(radians(latitude)))) AS wide
    FROM searches
) AS a
JOIN (${sensor_sites_ingest}) AS b
    ON b.latitude BETWEEN round(a.latitude - high, 6) AND round(a.latitude + high, 6)
    AND b.longitude BETWEEN round(a.longitude - wide, 6) AND round(a.longitude + wide, 6)
WHERE site_type IN ('ST', 'LK', 'SP', 'WE')
