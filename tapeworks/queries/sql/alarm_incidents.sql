SELECT alarm, resource, min(period_start) AS opened_at, closed_at, count(*) AS breaching_periods,
       if(alarm = 'delivery', min(value), max(value)) AS worst_value
FROM (
    SELECT *, min(period_start) FILTER (state = 'OK') OVER (
                  PARTITION BY alarm, resource ORDER BY period_start DESC) AS closed_at
    FROM @alarm_periods
)
WHERE state = 'ALARM'
GROUP BY alarm, resource, closed_at
