SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side, object_key
FROM @message_facts ANTI JOIN @facts USING (s, t)
WHERE object_key IS NOT NULL AND t IS NOT NULL AND e_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY written_at, object_key, place) = 1
