WITH cases AS (
    ${judged_probabilities}
), filled AS (
    SELECT bins.model_name, bin::INT AS bin, count(case_id) AS n_cases,
        coalesce(avg(safe_probability), (bin + 0.5e0) / 10) AS mean_probability,
        coalesce(avg(is_safe::INT), 0) AS safe_share
    FROM (SELECT *, unnest(range(10)) AS bin FROM (SELECT DISTINCT model_name FROM cases)) AS bins
    LEFT JOIN cases ON cases.model_name = bins.model_name AND safe_probability >= bin * 0.1e0
        AND safe_probability < if(bin = 9, 2, (bin + 1) * 0.1e0)
    GROUP BY bins.model_name, bin
)
SELECT *,
    sum(n_cases * abs(safe_share - mean_probability)) OVER model / sum(n_cases) OVER model AS ece
FROM filled
WINDOW model AS (PARTITION BY model_name)
