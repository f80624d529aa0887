SELECT model_name, outcome, n_cases, 100 * n_cases / total AS share_pct
FROM (SELECT * RENAME (n_cases AS total) FROM (${classification_metrics}))
UNPIVOT (n_cases FOR outcome IN (true_positives, false_positives, false_negatives, true_negatives))
