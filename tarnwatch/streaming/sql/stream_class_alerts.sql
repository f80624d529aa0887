SELECT site_id, sample_date, lag(sample_date) OVER series AS previous_date,
    lag(wqi_class) OVER series AS previous_class, wqi_class, wqi,
    if(grade > lag(grade) OVER series, 'better', 'worse') AS direction,
    lag(wqi) OVER series >= 70 AND wqi < 70 AS became_unsafe
FROM (
    SELECT *, list_position(['Very Poor', 'Poor', 'Fair', 'Good', 'Excellent'], wqi_class) AS grade
    FROM (${stream_daily_index})
)
WINDOW series AS (PARTITION BY site_id ORDER BY sample_date)
QUALIFY wqi_class <> previous_class
