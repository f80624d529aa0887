SELECT state AS state_code, coalesce(parameter, 'any') AS parameter, count(*) AS n_measurements,
    count(DISTINCT site_id) AS n_stations, count(DISTINCT (site_id, sample_date)) AS n_station_days
FROM (
    SELECT *, coalesce(state_code, 'Unknown') AS state
    FROM (${lab_results_ingest})
    LEFT JOIN (${stations_ingest}) USING (site_id)
    WHERE parameter IS NOT NULL AND measured_value IS NOT NULL
)
GROUP BY state, ROLLUP (parameter)
