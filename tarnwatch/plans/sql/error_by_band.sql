SELECT model_name, band_low, band_high, count(*) AS n_cases, avg(abs(residual)) AS mae
FROM (${judged_estimates})
JOIN (VALUES (0, 25), (25, 50), (50, 70), (70, 90), (90, 100)) AS bands (band_low, band_high)
    ON actual_wqi >= band_low AND actual_wqi < band_high
GROUP BY ALL
