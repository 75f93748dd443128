SELECT DISTINCT ON (symbol, tick_time)
       symbol, tick_time AS trade_second, count(*) OVER span AS tick_count, avg(price) OVER span AS avg_price
FROM @raw_ticks
WHERE price > 0 AND isfinite(price)
WINDOW span AS (PARTITION BY symbol ORDER BY tick_time RANGE INTERVAL 9 SECOND PRECEDING)
