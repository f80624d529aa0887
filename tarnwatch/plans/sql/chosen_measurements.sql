-- The measurements of each request's first search that has any.
WITH searches AS (${located_searches})
SELECT * RENAME (id AS request_id)
FROM (${measurements_of_searches})
QUALIFY step = min(step) OVER (PARTITION BY id)
