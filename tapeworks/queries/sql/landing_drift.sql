SELECT year, month, day, hour, date_trunc('hour', epoch_ms(e_time)) AS event_hour,
       count(*) AS row_count, count(DISTINCT s) AS symbol_count,
       count(*) FILTER (date_trunc('hour', epoch_ms(t_time)) <> date_trunc('hour', epoch_ms(e_time))) AS other_trade_hour
FROM raw_trades
WHERE s IS NOT NULL
GROUP BY ALL
