SELECT trade_hour,
       CAST(row_number() OVER (PARTITION BY trade_hour ORDER BY total_volume_usd DESC, symbol) AS INTEGER) AS volume_rank,
       symbol, trade_count, total_volume_usd,
       total_volume_usd / sum(total_volume_usd) OVER (PARTITION BY trade_hour) AS market_share
FROM (
    SELECT trade_hour, symbol, count(*) AS trade_count, sum(trade_value_usd) AS total_volume_usd
    FROM @market_trades GROUP BY ALL
)
QUALIFY volume_rank <= 10
