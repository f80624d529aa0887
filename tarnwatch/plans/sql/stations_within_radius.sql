WITH searches AS (${located_searches})
SELECT id AS request_id, step, site_id, distance_miles FROM (${stations_of_searches})
