-- The measurements that each row of `searches` uses: the portal's if there are any.
WITH reached AS (
    SELECT id, step, 'WQP' AS data_source, site_id, sample_date, parameter, measured_value
    FROM (${stations_of_searches})
    JOIN (${lab_results_ingest}) USING (site_id)
    WHERE parameter IS NOT NULL
    UNION ALL
    SELECT id, step, 'USGS NWIS', site_id, sample_date, parameter, measured_value
    FROM (${sensor_sites_of_searches})
    JOIN (${sensor_measurements}) USING (site_id)
)
SELECT reached.*, radius_miles, start_date
FROM reached
JOIN searches USING (id, step)
WHERE sample_date BETWEEN start_date AND end_date
QUALIFY data_source = 'WQP' OR NOT bool_or(data_source = 'WQP') OVER (PARTITION BY id, step)
