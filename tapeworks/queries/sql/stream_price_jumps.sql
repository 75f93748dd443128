SELECT *, lag(window_end) OVER series AS previous_window_end, lag(avg_price) OVER series AS previous_avg_price,
       avg_price / lag(avg_price) OVER series AS price_ratio
FROM (
    SELECT symbol, window_end, avg(price) AS avg_price
    FROM @stream_ticks WHERE price > 0 AND isfinite(price) GROUP BY ALL
)
WINDOW series AS (PARTITION BY symbol ORDER BY window_end)
QUALIFY price_ratio > 1.01 OR price_ratio < 0.99
