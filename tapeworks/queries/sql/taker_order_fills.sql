SELECT symbol, trade_side, if(m, a, b) AS order_id, count(*) AS fill_count,
       count(DISTINCT if(m, b, a)) AS maker_orders, sum(quantity) AS total_quantity,
       sum(trade_value_usd) / sum(quantity) AS vwap_usd, min(price_usd) AS low_price_usd,
       max(price_usd) AS high_price_usd, epoch_ms(min(e_time)) AS first_fill
FROM @market_trades
WHERE m IS NOT NULL AND if(m, a, b) IS NOT NULL
GROUP BY ALL
