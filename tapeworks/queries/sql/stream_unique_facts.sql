SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side, sequence_number
FROM @message_facts
WHERE sequence_number IS NOT NULL AND t IS NOT NULL AND e_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY arrived, sequence_number) = 1
