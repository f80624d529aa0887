WITH monitored AS (
    SELECT site_id, latitude, longitude, count(*) AS n, max(sample_date) AS last_date
    FROM (${stations_ingest})
    JOIN (${lab_results_ingest}) USING (site_id)
    WHERE site_group = 'surface' AND latitude IS NOT NULL
        AND parameter IS NOT NULL AND measured_value IS NOT NULL
    GROUP BY ALL
), places AS (
    ${zip_gazetteer_merge}
), near AS (
    SELECT zip_code, site_id, n, last_date, ${great_circle_miles} AS miles
    FROM places AS a
    JOIN monitored AS b ON b.latitude BETWEEN a.latitude - 1.5 AND a.latitude + 1.5
    WHERE miles <= 100
)
SELECT zip_code, count(*) FILTER (miles <= 25) AS n_stations,
    coalesce(sum(n) FILTER (miles <= 25), 0)::BIGINT AS n_measurements,
    max(last_date) FILTER (miles <= 25) AS last_sample_date,
    first(site_id ORDER BY miles, site_id) AS nearest_site_id, min(miles) AS nearest_miles
FROM places
LEFT JOIN near USING (zip_code)
GROUP BY zip_code
