SELECT state_code, result_id, site_id, sample_date, characteristic_name, measured_value, unit_code
FROM (${lab_results_ingest})
JOIN (${stations_ingest}) USING (site_id)
WHERE year(sample_date) = 2024 AND site_group = 'surface' AND state_code IS NOT NULL
    AND (parameter IS NOT NULL OR characteristic_name IN ('Nitrogen', 'Phosphorus'))
