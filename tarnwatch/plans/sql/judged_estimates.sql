-- The distinct cases on which an estimate can be judged.
SELECT DISTINCT model_name, case_id, actual_wqi, predicted_wqi,
    actual_wqi - predicted_wqi AS residual
FROM holdout_predictions
WHERE isfinite(actual_wqi) AND actual_wqi BETWEEN 0 AND 100 AND isfinite(predicted_wqi)
