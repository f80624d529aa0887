-- The accepted readings that were measured before they arrived, with instants in microseconds.
SELECT site_code AS site_id, parameter, reading AS measured_value,
    epoch_us(measured_at) AS measured, epoch_us(received_at) AS received
FROM sensor_readings
JOIN (
    VALUES ('00400', 'ph', 0, 14), ('00300', 'dissolved_oxygen', 0, 20),
        ('00010', 'temperature', -5, 45), ('63680', 'turbidity', 0, 1000),
        ('99133', 'nitrate', 0, 100), ('00095', 'conductance', 0, 5000)
) AS limits (parameter_code, parameter, low, high) USING (parameter_code)
WHERE site_code IS NOT NULL AND reading BETWEEN low AND high AND measured_at <= received_at
