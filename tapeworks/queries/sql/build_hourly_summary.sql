SELECT md5(symbol || '-' || coalesce(strftime(trade_hour, '%Y-%m-%d %H:%M:%S.%f'), '<null>')) AS summary_id,
       symbol, trade_hour, count(*) AS trade_count, sum(quantity) AS total_quantity,
       sum(trade_value_usd) AS total_volume_usd, avg(price_usd) AS avg_price_usd,
       min(price_usd) AS low_price_usd, max(price_usd) AS high_price_usd,
       min(price_usd) AS open_price_usd, max(price_usd) AS close_price_usd,
       max(price_usd) - min(price_usd) AS price_range_usd,
       sum(if(NOT m, quantity, 0)) AS buy_quantity, sum(if(m, quantity, 0)) AS sell_quantity,
       if(sum(quantity) > 0, sum(if(NOT m, quantity, 0)) / sum(quantity), 0) AS buy_ratio
FROM @facts
GROUP BY symbol, trade_hour
