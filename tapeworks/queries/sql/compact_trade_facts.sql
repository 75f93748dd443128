SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side,
       CAST(event_timestamp AS DATE) AS event_date
FROM @appended_facts
