-- Twelve months for each id of `series` (id, sample_date, wqi) from `starts` (id, day, baseline).
WITH frames AS (
    FROM series
    WINDOW whole AS (PARTITION BY id)
    QUALIFY count(*) OVER whole >= 3
        AND (count(*) OVER whole <= 30 OR max(sample_date) OVER whole - sample_date <= 180)
), slopes AS (
    SELECT id, regr_slope(wqi, sample_date - DATE '2020-01-01') AS slope
    FROM frames
    GROUP BY id
    HAVING min(wqi) < max(wqi)
), projected AS (
    SELECT id, ahead::INT AS months_ahead, (day + to_months(ahead::INT))::DATE AS forecast_date,
        baseline AS baseline_wqi, if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
        least(100, greatest(0, baseline + slope_per_day * (forecast_date - day))) AS forecast_wqi
    FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM slopes JOIN starts USING (id))
)
SELECT *,
    CASE WHEN arg_max(forecast_wqi, months_ahead) OVER whole - baseline_wqi > 2 THEN 'improving'
        WHEN arg_max(forecast_wqi, months_ahead) OVER whole - baseline_wqi < -2 THEN 'declining'
        ELSE 'stable'
    END AS trend
FROM projected
WINDOW whole AS (PARTITION BY id)
