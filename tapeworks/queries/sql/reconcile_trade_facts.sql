SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side
FROM @reconciled_facts
