WITH series AS (
    SELECT request_id AS id, sample_date, wqi FROM (${lookup_daily_index})
), starts AS (
    SELECT request_id AS id, make_timestamp(epoch_us(requested_at))::DATE AS day, wqi AS baseline
    FROM (${zip_lookup})
    JOIN search_requests USING (request_id)
)
SELECT * RENAME (id AS request_id) FROM (${forecast_rules})
