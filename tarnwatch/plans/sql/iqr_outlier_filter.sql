WITH outliers AS (
    FROM (${training_values})
    JOIN (${iqr_outlier_report}) USING (parameter)
    WHERE measured < lower_fence - 1e-9 OR measured > upper_fence + 1e-9
)
SELECT water_body_id, sample_year, ph, dissolved_oxygen, temperature, nitrate, conductance, wqi
FROM (${training_table_core})
ANTI JOIN outliers USING (water_body_id, sample_year)
