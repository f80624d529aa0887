WITH unscored AS (
    SELECT request_id, step, data_source,
        count(*) AS n_measurements, count(DISTINCT site_id) AS n_sites, ${parameter_medians}
    FROM (${chosen_measurements})
    GROUP BY request_id, step, data_source
)
SELECT request_id,
    CASE WHEN status <> 'ok' THEN status WHEN step IS NULL THEN 'no_data'
        WHEN n_params = 0 THEN 'no_values' ELSE 'ok'
    END AS status,
    step, data_source, n_measurements, n_sites,
    ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance, wqi,
    if(n_params > 0, wqi_class, NULL) AS wqi_class,
    if(n_params > 0, coalesce(conductance > 3000, false), NULL) AS high_conductance
FROM (${request_validation})
LEFT JOIN (${index_rules}) USING (request_id)
