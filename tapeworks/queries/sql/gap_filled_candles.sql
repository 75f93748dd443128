WITH traded AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS start,
           first(price_usd ORDER BY e_time, t NULLS FIRST, price_usd) AS opened, max(price_usd) AS high,
           min(price_usd) AS low, last(price_usd ORDER BY e_time, t NULLS FIRST, price_usd) AS closed,
           count(*) AS trades, sum(quantity) AS quantity
    FROM @market_trades GROUP BY ALL
), slots AS (
    SELECT symbol, unnest(range(min(start), date_trunc('day', min(start)) + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS slot
    FROM traded GROUP BY symbol, CAST(start AS DATE)
)
SELECT slots.symbol, slot AS candle_start, if(slot = start, opened, closed) AS open_price,
       if(slot = start, high, closed) AS high_price, if(slot = start, low, closed) AS low_price, closed AS close_price,
       if(slot = start, trades, 0) AS trade_count, if(slot = start, quantity, 0) AS total_quantity
FROM slots ASOF JOIN traded ON slots.symbol = traded.symbol AND slot >= start
