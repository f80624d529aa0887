SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY sample_date DESC))::INT AS recency,
    sample_date, wqi,
    CASE WHEN wqi >= 90 THEN 'Excellent' WHEN wqi >= 70 THEN 'Good' WHEN wqi >= 50 THEN 'Fair'
        WHEN wqi >= 25 THEN 'Poor' ELSE 'Very Poor'
    END AS band
FROM (${site_daily_index})
QUALIFY recency <= 30
