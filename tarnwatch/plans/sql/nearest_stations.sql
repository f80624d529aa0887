WITH monitored AS (
    SELECT * FROM (${stations_ingest}) JOIN (${site_series_summary}) USING (site_id)
    WHERE site_group = 'surface' AND latitude IS NOT NULL
), measured AS (
    SELECT zip_code, site_id, ${great_circle_miles} AS distance_miles
    FROM (${zip_gazetteer_merge}) AS a, monitored AS b
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY distance_miles, site_id) AS place
    FROM measured
    QUALIFY place <= 5
)
SELECT zip_code, place::INT AS nearness_rank, site_id, distance_miles, last_date, latest_wqi,
    latest_class
FROM ranked
JOIN monitored USING (site_id)
