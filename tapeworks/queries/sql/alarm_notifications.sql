SELECT alarm, resource, period_start, state, value
FROM @alarm_periods
QUALIFY state <> lag(state, 1, 'OK') OVER (PARTITION BY alarm, resource ORDER BY period_start)
    AND (state = 'ALARM' OR alarm IN ('lag', 'delivery'))
