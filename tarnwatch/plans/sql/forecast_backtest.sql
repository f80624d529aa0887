WITH days AS (
    SELECT row_number() OVER (ORDER BY site_id, sample_date) AS id, site_id, sample_date, wqi
    FROM (${site_daily_index})
), starts AS (
    SELECT id, site_id, sample_date AS day, wqi AS baseline FROM days
), series AS (
    SELECT starts.id, sample_date, wqi
    FROM starts JOIN days USING (site_id)
    WHERE sample_date <= day
), outcomes AS (
    SELECT site_id, date_trunc('month', sample_date) AS month, median(wqi) AS outcome
    FROM days
    GROUP BY ALL
)
SELECT site_id, months_ahead, count(*) AS n_forecasts, avg(forecast_wqi - outcome) AS bias,
    avg(abs(forecast_wqi - outcome)) AS mae, avg(abs(baseline_wqi - outcome)) AS no_change_mae,
    no_change_mae - mae > 1e-9 AS beats_no_change
FROM (${forecast_rules})
JOIN starts USING (id)
JOIN outcomes USING (site_id)
WHERE month = date_trunc('month', forecast_date)
GROUP BY site_id, months_ahead
