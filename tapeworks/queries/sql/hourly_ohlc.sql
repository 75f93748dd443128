SELECT symbol, trade_hour, count(*) AS trade_count,
       first(price_usd ORDER BY event_timestamp, t NULLS FIRST, price_usd) FILTER (price_usd IS NOT NULL) AS open_price_usd,
       max(price_usd) AS high_price_usd, min(price_usd) AS low_price_usd,
       last(price_usd ORDER BY event_timestamp, t NULLS FIRST, price_usd) FILTER (price_usd IS NOT NULL) AS close_price_usd,
       sum(quantity) AS total_quantity
FROM @facts
WHERE e_time IS NOT NULL
GROUP BY ALL
