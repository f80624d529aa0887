-- The distinct cases on which a probability can be judged.
SELECT DISTINCT model_name, case_id, safe_probability,
    actual_wqi >= 70 AS is_safe, safe_probability > 0.5 AS called_safe
FROM holdout_predictions
WHERE isfinite(actual_wqi) AND actual_wqi BETWEEN 0 AND 100
    AND isfinite(safe_probability) AND safe_probability BETWEEN 0 AND 1
