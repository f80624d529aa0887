WITH results AS (${lab_results_ingest})
SELECT result_id, site_id, sample_date, characteristic_name, measured_value
FROM results
WHERE site_id NOT IN (
    SELECT site_id FROM results WHERE parameter = 'conductance' AND measured_value > 5000
)
