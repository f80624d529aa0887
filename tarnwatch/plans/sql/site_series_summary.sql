SELECT site_id, count(*) AS n_days, sum(n_measurements)::BIGINT AS n_measurements,
    min(sample_date) AS first_date, max(sample_date) AS last_date,
    avg(wqi) AS mean_wqi, min(wqi) AS min_wqi, max(wqi) AS max_wqi,
    count(*) FILTER (wqi >= 70) AS n_safe_days,
    arg_max(wqi, sample_date) AS latest_wqi, arg_max(wqi_class, sample_date) AS latest_class
FROM (${site_daily_index})
GROUP BY site_id
