SELECT sample_id, sample_date, ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance
FROM (${scored_samples})
WHERE conductance IS NULL OR conductance <= 5000
