SELECT symbol, trade_hour, count(*) AS trade_count, sum(quantity) AS total_quantity,
       sum(trade_value_usd) AS total_volume_usd, avg(price_usd) AS avg_price_usd,
       min(price_usd) AS low_price_usd, max(price_usd) AS high_price_usd,
       sum(if(NOT m, quantity, 0)) AS buy_quantity, sum(if(m, quantity, 0)) AS sell_quantity
FROM @message_facts
WHERE sequence_number IS NOT NULL
GROUP BY ALL
