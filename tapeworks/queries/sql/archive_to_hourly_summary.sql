SELECT symbol, trade_hour, count(*) AS trade_count, sum(quantity) AS total_quantity,
       sum(trade_value_usd) AS total_volume_usd, avg(price_usd) AS avg_price_usd,
       min(price_usd) AS low_price_usd, max(price_usd) AS high_price_usd
FROM @message_facts
WHERE is_trade_file
GROUP BY ALL
