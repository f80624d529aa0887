-- The portal stations in the circle of each row of `searches`.
SELECT id, step, site_id, ${great_circle_miles} AS distance_miles
FROM searches AS a
JOIN (${stations_ingest}) AS b ON b.latitude BETWEEN a.latitude - 2 AND a.latitude + 2
WHERE distance_miles <= radius_miles
    AND (site_group = 'surface' OR site_group = 'groundwater' AND include_groundwater)
