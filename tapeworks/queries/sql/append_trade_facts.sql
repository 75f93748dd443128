SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side,
       year, month, day, hour
FROM @appended_facts
