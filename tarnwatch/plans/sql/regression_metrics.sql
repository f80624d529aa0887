SELECT model_name, count(*) AS n_cases, avg(abs(residual)) AS mae,
    avg(residual * residual) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(actual_wqi), 0) AS r2,
    1 - var_pop(residual) / nullif(var_pop(actual_wqi), 0) AS explained_variance,
    avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
    min(residual) AS min_residual, max(residual) AS max_residual
FROM (${judged_estimates})
GROUP BY model_name
