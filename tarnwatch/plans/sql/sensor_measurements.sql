SELECT site_code AS site_id, make_timestamp(epoch_us(measured_at))::DATE AS sample_date,
    characteristic_name, parameter, reading AS measured_value
FROM sensor_readings
JOIN (
    VALUES ('00400', 'ph', 'pH'), ('00300', 'dissolved_oxygen', 'Dissolved oxygen (DO)'),
        ('00010', 'temperature', 'Temperature, water'), ('63680', 'turbidity', 'Turbidity'),
        ('99133', 'nitrate', 'Nitrate'), ('00095', 'conductance', 'Specific conductance')
) AS codes (parameter_code, parameter, characteristic_name) USING (parameter_code)
WHERE site_code IS NOT NULL AND measured_at IS NOT NULL AND isfinite(reading)
