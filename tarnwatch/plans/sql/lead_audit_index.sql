SELECT if(grouping(state) = 1, 'all', 'state') AS scope, coalesce(state, 'ALL') AS state_code,
    count(*) AS n_contaminated, count(*) FILTER (missed) AS n_false_negative,
    100 * n_false_negative / nullif(n_contaminated, 0) AS false_negative_pct,
    max(lead_ppb) FILTER (missed) AS max_missed_lead_ppb
FROM (
    SELECT state_code AS state, lead_ppb, wqi_class IN ('Good', 'Excellent') AS missed
    FROM (${scored_samples})
    WHERE lead_ppb > 15
)
GROUP BY ROLLUP (state)
