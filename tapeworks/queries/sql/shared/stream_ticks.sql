SELECT sequence_number, arrived, symbol, t_time, price_usd AS price,
       date_trunc('second', epoch_ms(t_time)) AS tick_time,
       time_bucket(INTERVAL 10 SECOND, epoch_ms(t_time)) AS window_start,
       time_bucket(INTERVAL 10 SECOND, epoch_ms(t_time)) + INTERVAL 10 SECOND AS window_end,
       time_bucket(INTERVAL 10 SECOND, arrived) AS batch_start
FROM @messages
WHERE sequence_number IS NOT NULL AND s IS NOT NULL AND t_time IS NOT NULL AND price_usd IS NOT NULL
