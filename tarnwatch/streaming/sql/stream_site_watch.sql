WITH readings AS (
    ${credible_readings}
), newest AS (
    SELECT site_id, arrival.received, parameter,
        max((measured, measured_value))[2] AS measured_value
    FROM (SELECT DISTINCT site_id, received FROM readings) AS arrival
    JOIN readings USING (site_id)
    WHERE readings.received <= arrival.received
    GROUP BY ALL
), unscored AS (
    SELECT site_id, received, ${parameter_medians}
    FROM newest
    GROUP BY site_id, received
), arrivals AS (
    SELECT site_id, received, wqi, wqi_class, 24 * 3600 * 1000000::BIGINT AS patience,
        lag(wqi_class) OVER in_order AS class_before, lag(received) OVER in_order AS previous,
        coalesce(lead(received) OVER in_order, max(received) OVER ()) AS heard_next
    FROM (${index_rules})
    WINDOW in_order AS (PARTITION BY site_id ORDER BY received)
), alerts AS (
    SELECT *, received AS instant, 'class_change' AS alert_type, class_before AS previous_class
    FROM arrivals WHERE wqi_class != class_before
    UNION ALL
    SELECT *, received + patience, 'silent', NULL FROM arrivals WHERE heard_next > received + patience
    UNION ALL
    SELECT *, received, 'resumed', NULL FROM arrivals WHERE received > previous + patience
)
SELECT site_id, make_timestamptz(instant) AS alert_at, alert_type, previous_class, wqi_class, wqi
FROM alerts
