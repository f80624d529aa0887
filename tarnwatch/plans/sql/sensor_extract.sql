WITH believable AS (FROM sensor_readings WHERE (measured_at > received_at) IS NOT TRUE),
newest AS (
    WITH sensor_readings AS (FROM believable)
    SELECT max(sample_date) AS end_date FROM (${sensor_measurements})
)
SELECT * EXCLUDE (end_date)
FROM (${sensor_measurements}) JOIN newest ON sample_date BETWEEN end_date - 30 AND end_date
