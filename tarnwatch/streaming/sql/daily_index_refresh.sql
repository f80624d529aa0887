WITH current_results AS (${lab_results_upsert})
FROM (WITH lab_results AS (FROM current_results) FROM (${site_daily_index}))
