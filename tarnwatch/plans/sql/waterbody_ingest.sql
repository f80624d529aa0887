SELECT if(grouping(code) = 1, 'all', 'determinand') AS scope,
    coalesce(code, 'ALL') AS determinand_code,
    count(*) AS n_rows, count(*) FILTER (isfinite(mean_value)) AS n_values,
    count(DISTINCT nullif(water_body_id, '')) AS n_bodies,
    count(DISTINCT nullif(country, '')) AS n_countries,
    min(sample_year) AS first_year, max(sample_year) AS last_year
FROM (SELECT *, coalesce(nullif(determinand_code, ''), '(none)') AS code FROM waterbody_records)
GROUP BY ROLLUP (code)
