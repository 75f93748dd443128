SELECT symbol, trade_id, t_time, price_usd AS price,
       date_trunc('second', epoch_ms(t_time)) AS tick_time,
       time_bucket(INTERVAL 10 SECOND, epoch_ms(t_time)) AS window_start
FROM @raw_numbers
WHERE s IS NOT NULL AND t_time IS NOT NULL AND price_usd IS NOT NULL
