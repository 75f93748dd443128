WITH ticks AS (SELECT * FROM @raw_ticks WHERE price > 0 AND isfinite(price)), served AS (
    SELECT symbol, window_start + INTERVAL 10 SECOND AS window_end, avg(price) AS served_price FROM ticks GROUP BY ALL
)
SELECT ticks.symbol, trade_id, t_time, price AS price_usd, window_end, served_price, price / served_price AS price_ratio
FROM ticks ASOF LEFT JOIN served ON ticks.symbol = served.symbol AND tick_time >= window_end
