WITH series AS (
    SELECT site_id AS id, sample_date, wqi FROM (${site_daily_index})
), starts AS (
    SELECT id, max(sample_date) AS day, arg_max(wqi, sample_date) AS baseline
    FROM series
    GROUP BY id
)
SELECT * RENAME (id AS site_id) FROM (${forecast_rules})
