SELECT sample_id, wqi, band, next_up, next_down,
    floor(top - wqi)::INT AS margin_up, floor(wqi - bottom)::INT AS margin_down,
    [cutoff FOR cutoff IN [90, 70, 50, 25] IF abs(wqi - cutoff) <= 5][1] AS near_cutoff,
    verdict, least(95, 50 + 3 * least(margin_up, margin_down)) AS confidence_pct
FROM (${scored_samples})
JOIN (
    VALUES ('Excellent', 90, NULL, NULL, 'Good', 'SAFE'),
        ('Good', 70, 90, 'Excellent', 'Fair', 'SAFE'),
        ('Fair', 50, 70, 'Good', 'Poor', 'MARGINAL'),
        ('Poor', 25, 50, 'Fair', 'Very Poor', 'UNSAFE'),
        ('Very Poor', NULL, 25, 'Poor', NULL, 'UNSAFE')
) AS bands (band, bottom, top, next_up, next_down, verdict)
    ON wqi >= coalesce(bottom, 0) AND wqi < coalesce(top, 101)
