WITH unscored AS (
    SELECT request_id, sample_date,
        count(*) AS n_measurements, count(DISTINCT site_id) AS n_sites, ${parameter_medians}
    FROM (${chosen_measurements})
    WHERE measured_value IS NOT NULL
    GROUP BY request_id, sample_date
)
SELECT request_id, sample_date, n_measurements, n_sites, n_params, wqi, wqi_class
FROM (${index_rules})
