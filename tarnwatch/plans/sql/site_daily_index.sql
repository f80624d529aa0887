WITH unscored AS (
    SELECT site_id, sample_date, count(*) AS n_measurements, ${parameter_medians}
    FROM (${lab_results_ingest})
    WHERE parameter IS NOT NULL AND measured_value IS NOT NULL
    GROUP BY site_id, sample_date
)
SELECT site_id, sample_date, n_measurements, ph, dissolved_oxygen, temperature, turbidity, nitrate,
    conductance, n_params, wqi, wqi_class
FROM (${index_rules})
