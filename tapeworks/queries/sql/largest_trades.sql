SELECT symbol, event_date,
       CAST(row_number() OVER (
           PARTITION BY symbol, event_date
           ORDER BY trade_value_usd DESC, e_time, trade_id NULLS FIRST, price_usd, quantity) AS INTEGER) AS value_rank,
       trade_id, e_time, price_usd, quantity, trade_value_usd
FROM (
    SELECT DISTINCT symbol, CAST(event_timestamp AS DATE) AS event_date, trade_id, e_time, price_usd, quantity,
           trade_value_usd
    FROM @market_trades
)
QUALIFY value_rank <= 10
