SELECT sequence_number, symbol, p, t_time AS trade_time_ms, price_usd AS price,
       date_trunc('second', epoch_ms(t_time)) AS tick_time,
       symbol IS NOT NULL AND price_usd IS NOT NULL AS is_valid
FROM @messages
WHERE sequence_number IS NOT NULL
