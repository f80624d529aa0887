WITH months AS (
    SELECT site_id, year(sample_date) AS y, month(sample_date) AS m, median(wqi) AS wqi
    FROM (${site_daily_index})
    GROUP BY ALL
), pairs AS (
    SELECT a.site_id, if(abs(b.wqi - a.wqi) <= 1e-9, 0, (b.wqi - a.wqi) / (b.y - a.y)) AS slope
    FROM months AS a JOIN months AS b ON a.site_id = b.site_id AND a.m = b.m AND a.y < b.y
), terms AS (
    SELECT site_id, count(*) AS n, 1 AS factor FROM months GROUP BY site_id, m
    UNION ALL
    SELECT site_id, count(*), -1 FROM months GROUP BY site_id, m, round(wqi, 6)
), totals AS (
    SELECT *, (abs(kendall_s) - 1) / sqrt(s_variance) AS z
    FROM (
        SELECT site_id, count(*) AS n_pairs, median(slope) AS slope,
            sum(sign(slope))::BIGINT AS kendall_s
        FROM pairs GROUP BY site_id
    ) JOIN (
        SELECT site_id, sum(if(factor = 1, n, 0))::BIGINT AS n_months,
            sum(factor * n * (n - 1) * (2 * n + 5))::DOUBLE / 18 AS s_variance
        FROM terms GROUP BY site_id
    ) USING (site_id)
), tested AS (
    -- Both tails of the normal law, by Simpson's rule over the ten units beyond z.
    SELECT *, if(kendall_s = 0, 1, 0.005 / 3 * sqrt(2 / pi()) * list_sum(list_transform(
        range(2001), lambda i: if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-pow(z + 0.005 * i, 2) / 2)
    ))) AS p
    FROM totals
)
SELECT site_id, n_months, n_pairs, if(abs(slope) < 1e-9, 0, slope) AS slope_per_year,
    kendall_s, s_variance, if(p < 1e-12, 0, p) AS p_value,
    CASE WHEN p >= 0.05 THEN 'stable' WHEN kendall_s > 0 THEN 'improving' ELSE 'declining' END
        AS trend
FROM tested
