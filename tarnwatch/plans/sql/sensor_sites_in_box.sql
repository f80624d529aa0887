WITH searches AS (${located_searches})
SELECT id AS request_id, step, site_id AS site_code FROM (${sensor_sites_of_searches})
