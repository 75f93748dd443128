SELECT DISTINCT ON (symbol, trade_minute)
       symbol, trade_minute, sum(quantity) OVER today AS cum_quantity,
       sum(trade_value_usd) OVER today AS cum_volume_usd, cum_volume_usd / cum_quantity AS vwap_usd,
       sum(if(NOT m, quantity, 0)) OVER today AS cum_buy_quantity,
       sum(if(m, quantity, 0)) OVER today AS cum_sell_quantity
FROM (SELECT *, date_trunc('minute', event_timestamp) AS trade_minute FROM @market_trades)
WINDOW today AS (PARTITION BY symbol, CAST(trade_minute AS DATE) ORDER BY trade_minute)
