SELECT symbol, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS tick_count, avg(price) AS avg_price
FROM @raw_ticks
GROUP BY ALL
