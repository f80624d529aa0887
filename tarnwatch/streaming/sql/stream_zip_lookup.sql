SELECT request_id, status, step, data_source, n_measurements, n_sites, wqi, wqi_class
FROM (${zip_lookup})
