WITH labelled AS (${training_table_core})
SELECT CASE is_safe WHEN true THEN 'safe' WHEN false THEN 'unsafe' ELSE 'all' END AS label_group,
    count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM labelled) AS share_pct,
    if(is_safe IS NULL, NULL, (SELECT count(*) / count(DISTINCT is_safe) FROM labelled) / count(*))
        AS class_weight,
    (SELECT avg(is_safe::INT) NOT BETWEEN 0.1 AND 0.9 FROM labelled) AS imbalanced,
    avg(wqi) AS mean_wqi, stddev_pop(wqi) AS std_wqi, min(wqi) AS min_wqi,
    quantile_cont(wqi, 0.25) AS q1_wqi, median(wqi) AS median_wqi,
    quantile_cont(wqi, 0.75) AS q3_wqi, max(wqi) AS max_wqi
FROM labelled
GROUP BY ROLLUP (is_safe)
HAVING count(*) > 0
