WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_name ORDER BY safe_probability)
            + (count(*) OVER (PARTITION BY model_name, safe_probability) - 1) / 2 AS mean_rank
    FROM (${judged_probabilities})
)
SELECT model_name, count(*) AS n_cases,
    count(*) FILTER (is_safe AND called_safe) AS true_positives,
    count(*) FILTER (NOT is_safe AND called_safe) AS false_positives,
    count(*) FILTER (is_safe AND NOT called_safe) AS false_negatives,
    count(*) FILTER (NOT is_safe AND NOT called_safe) AS true_negatives,
    avg((is_safe = called_safe)::INT) AS accuracy,
    coalesce(avg(is_safe::INT) FILTER (called_safe), 0) AS safe_precision,
    coalesce(avg(called_safe::INT) FILTER (is_safe), 0) AS safe_recall,
    coalesce(2 * safe_precision * safe_recall / nullif(safe_precision + safe_recall, 0), 0) AS f1,
    avg(pow(safe_probability - is_safe::INT, 2)) AS brier,
    (avg(mean_rank) FILTER (is_safe) - avg(mean_rank) FILTER (NOT is_safe)) / count(*) + 0.5
        AS roc_auc
FROM ranked
GROUP BY model_name
