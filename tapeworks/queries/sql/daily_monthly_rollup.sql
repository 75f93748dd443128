SELECT grain, symbol, CAST(date_trunc(grain, event_timestamp) AS DATE) AS period_start, count(*) AS trade_count,
       count(DISTINCT trade_hour) AS active_hours, sum(quantity) AS total_quantity,
       sum(trade_value_usd) AS total_volume_usd, avg(price_usd) AS avg_price_usd,
       sum(trade_value_usd) / sum(quantity) AS vwap_usd, min(price_usd) AS low_price_usd,
       max(price_usd) AS high_price_usd, sum(if(NOT m, quantity, 0)) / sum(quantity) AS buy_ratio
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM @market_trades)
GROUP BY ALL
