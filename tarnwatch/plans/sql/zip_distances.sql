WITH places AS (${zip_gazetteer_merge})
SELECT a.zip_code AS zip_a, b.zip_code AS zip_b, ${great_circle_miles} AS distance_miles
FROM places AS a
JOIN places AS b ON b.latitude BETWEEN a.latitude - 1.5 AND a.latitude + 1.5
WHERE a.zip_code < b.zip_code AND distance_miles <= 100
