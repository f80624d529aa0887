WITH counted AS (
    SELECT model_name, count(*) AS n_cases, sum(copies - 1)::BIGINT AS n_repeats,
        (SELECT count(DISTINCT case_id) FROM holdout_predictions) - count(*) AS n_skipped,
        count(*) FILTER (actual_wqi IS NULL OR isnan(actual_wqi)) AS n_missing_actual,
        count(*) FILTER (NOT isnan(actual_wqi) AND (actual_wqi < 0 OR actual_wqi > 100))
            AS n_bad_actual,
        count(*) FILTER (predicted_wqi IS NULL OR isnan(predicted_wqi)) AS n_missing_prediction,
        count(*) FILTER (isinf(predicted_wqi)) AS n_infinite_prediction,
        count(*) - count(*) FILTER (safe_probability BETWEEN 0 AND 1 AND isfinite(safe_probability))
            AS n_bad_probability
    FROM (SELECT *, count(*) AS copies FROM holdout_predictions GROUP BY ALL)
    GROUP BY model_name
)
SELECT *,
    n_skipped + n_missing_actual + n_bad_actual + n_missing_prediction + n_infinite_prediction
        + n_bad_probability = 0 AS passed
FROM counted
