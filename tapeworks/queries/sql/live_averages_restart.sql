WITH ticks AS (SELECT *, arrived < TIMESTAMP '2025-01-02 04:00:05' AS came_first FROM @stream_ticks)
SELECT symbol, window_start, window_end, count(*) AS tick_count, avg(price) AS avg_price
FROM ticks
WHERE came_first
   OR coalesce(window_end > (SELECT max(tick_time) - INTERVAL 10 SECOND FROM ticks WHERE came_first), true)
GROUP BY ALL
