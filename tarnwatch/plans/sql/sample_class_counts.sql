SELECT state_code, wqi_class, count(*) AS n_samples,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS share_pct,
    CASE wqi_class WHEN 'Excellent' THEN '#00CC00' WHEN 'Good' THEN '#0066FF'
        WHEN 'Fair' THEN '#FFCC00' WHEN 'Poor' THEN '#FF6600'
        WHEN 'Very Poor' THEN '#CC0000' ELSE '#808080'
    END AS colour
FROM (${scored_samples})
GROUP BY state_code, wqi_class
