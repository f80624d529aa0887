-- Every planned search with its centre.
SELECT ladder.* RENAME (request_id AS id), latitude, longitude, include_groundwater
FROM (${search_ladder}) AS ladder
JOIN (${request_validation}) USING (request_id)
JOIN search_requests USING (request_id)
