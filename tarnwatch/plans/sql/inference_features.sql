WITH candidates AS (
    SELECT *, sample_id AS id, year(sample_date)::INT AS sample_year FROM (${scored_samples})
)
SELECT * RENAME (id AS sample_id) FROM (${scoring_features})
