SELECT symbol, start AS window_start, start + INTERVAL 60 SECOND AS window_end,
       count(*) AS tick_count, avg(price) AS avg_price
FROM (
    SELECT symbol, price, window_start - to_seconds(unnest([0, 10, 20, 30, 40, 50])) AS start
    FROM @stream_ticks
    WHERE price > 0 AND isfinite(price)
)
GROUP BY ALL
