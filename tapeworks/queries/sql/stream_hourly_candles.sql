SELECT symbol, trade_hour, count(*) AS trade_count,
       first(price_usd ORDER BY event_timestamp, t NULLS FIRST, price_usd) AS open_price_usd,
       max(price_usd) AS high_price_usd, min(price_usd) AS low_price_usd,
       last(price_usd ORDER BY event_timestamp, t NULLS FIRST, price_usd) AS close_price_usd,
       sum(quantity) AS total_quantity, sum(trade_value_usd) AS total_volume_usd
FROM @message_facts
WHERE sequence_number IS NOT NULL AND e_time IS NOT NULL
  AND price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity)
GROUP BY ALL
