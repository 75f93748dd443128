SELECT alarm, resource, max(period_start) AS period_start, arg_max(value, period_start) AS value,
       arg_max(state, period_start) AS state, count(*) FILTER (state = 'ALARM') AS breaching_periods
FROM @alarm_periods
GROUP BY alarm, resource
