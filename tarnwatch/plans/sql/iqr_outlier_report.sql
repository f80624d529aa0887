WITH long AS (
    ${training_values}
), fences AS (
    SELECT parameter, count(measured) AS n_values,
        if(n_values >= 10, quantile_cont(measured, 0.25), NULL) AS q1,
        if(n_values >= 10, quantile_cont(measured, 0.75), NULL) AS q3,
        q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM long
    GROUP BY parameter
)
SELECT fences.*,
    count(*) FILTER (measured < lower_fence - 1e-9 OR measured > upper_fence + 1e-9) AS n_outliers
FROM fences
JOIN long USING (parameter)
GROUP BY ALL
