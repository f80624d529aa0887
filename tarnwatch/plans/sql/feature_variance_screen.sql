WITH candidates AS (
    SELECT *, survey_id AS id, 2024 AS sample_year FROM (${flat_coverage}) WHERE status = 'usable'
)
SELECT feature, count(*) AS n_samples, count(given) AS n_values,
    if(var_pop(given) >= 1e-10, var_pop(given), 0) AS variance, variance > 0 AS kept
FROM (SELECT COLUMNS(* EXCLUDE (id))::DOUBLE FROM (${scoring_features}))
UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(*)))
GROUP BY feature
