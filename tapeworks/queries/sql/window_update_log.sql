SELECT DISTINCT ON (batch_start, symbol, window_start)
       batch_start, symbol, window_start, count(*) OVER so_far AS tick_count, avg(price) OVER so_far AS avg_price
FROM @replayed_ticks
WHERE NOT is_late
WINDOW so_far AS (PARTITION BY symbol, window_start ORDER BY batch_start)
