WITH readings AS (
    SELECT *, make_timestamp(measured)::DATE AS sample_date,
        epoch_us((sample_date + 3)::TIMESTAMP) AS deadline
    FROM (${credible_readings})
), closed AS (
    FROM readings WHERE deadline <= (SELECT max(measured) FROM readings WHERE received < deadline)
), counted AS (
    SELECT DISTINCT site_id, sample_date, parameter, measured, measured_value
    FROM closed WHERE received < deadline
    UNION ALL
    SELECT site_id, sample_date, NULL, NULL, NULL FROM closed WHERE received >= deadline
), unscored AS (
    SELECT site_id, sample_date, count(parameter) AS n_measurements,
        count(*) - count(parameter) AS n_late, ${parameter_medians}
    FROM counted
    GROUP BY site_id, sample_date
)
SELECT site_id, sample_date, n_measurements, n_late, n_params, wqi, wqi_class FROM (${index_rules})
