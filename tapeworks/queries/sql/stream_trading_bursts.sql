WITH marked AS (
    SELECT *, t_time - lag(t_time) OVER (PARTITION BY symbol ORDER BY t_time) > 30000 AS follows_pause
    FROM @stream_ticks
    WHERE price > 0 AND isfinite(price)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY symbol ORDER BY t_time) AS burst FROM marked
)
SELECT symbol, epoch_ms(min(t_time)) AS burst_start, epoch_ms(max(t_time)) AS burst_end,
       count(*) AS tick_count, min(price) AS low_price, max(price) AS high_price
FROM numbered
GROUP BY symbol, burst
