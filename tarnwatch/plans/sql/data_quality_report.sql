SELECT parameter, count(*) AS n_rows, 100 * avg((measured IS NULL)::INT) AS missing_pct,
    min(measured) AS min_value, max(measured) AS max_value,
    avg(measured) AS mean_value, stddev_samp(measured) AS std_value,
    count(*) FILTER (is_safe) AS n_safe, count(*) FILTER (NOT is_safe) AS n_unsafe
FROM (SELECT *, NULL::DOUBLE AS turbidity FROM (${training_table_core}))
UNPIVOT INCLUDE NULLS (
    measured FOR parameter IN (ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance)
)
GROUP BY parameter
