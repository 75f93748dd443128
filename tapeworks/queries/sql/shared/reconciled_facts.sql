SELECT * FROM @facts JOIN @schedule
    ON arrived < as_of
   AND concat_ws('-', year, month, day) IN (strftime(as_of, '%Y-%m-%d'), strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d'))
WHERE t IS NOT NULL AND e_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY run, arrived, e_time, price_usd, quantity, m) = 1
