SELECT request_id, step, data_source, radius_miles, start_date,
    count(*) AS n_measurements, count(DISTINCT site_id) AS n_sites
FROM (${chosen_measurements})
GROUP BY ALL
