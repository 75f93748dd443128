SELECT resource, period_start, value, state FROM @alarm_periods WHERE alarm = 'delivery'
