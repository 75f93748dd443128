SELECT symbol, trade_hour, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_hour)) AS log_return
FROM (
    SELECT symbol, trade_hour, last(price_usd ORDER BY e_time, t NULLS FIRST, price_usd) AS price
    FROM @market_trades GROUP BY ALL
)
QUALIFY log_return IS NOT NULL
