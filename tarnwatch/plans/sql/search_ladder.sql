WITH asked AS (
    SELECT request_id, radius_miles AS r, start_date AS since, end_date, unnest([1, 2, 3]) AS step
    FROM search_requests
    JOIN (${request_validation}) USING (request_id)
    WHERE status = 'ok'
), planned AS (
    SELECT request_id, step,
        ['Local search', 'Expanded radius', 'Extended history (4yr)'][step] AS label,
        least(100, greatest(5, round(if(step = 2, greatest(1.5 * r, r + 15, 40), r) + 1e-9, 1)))
            AS radius_miles,
        if(step = 3, least(since, end_date - 1460), since) AS start_date, end_date
    FROM asked
    WHERE step <> 2 OR r < 100
), worded AS (
    SELECT *, end_date - start_date AS n_days,
        if(n_days >= 365, format('{:g}', round(n_days / 365, 1)), greatest(n_days // 30, 1)::TEXT)
            AS amount
    FROM planned
    QUALIFY step = min(step) OVER (PARTITION BY request_id, radius_miles, start_date)
)
SELECT request_id, step, label, radius_miles, start_date, end_date, step > 1 AS auto_adjusted,
    format('{} ({} mi, {} {}{})', label, floor(radius_miles)::INT, amount,
        if(n_days >= 365, 'year', 'month'), if(amount = '1', '', 's')) AS description
FROM worded
