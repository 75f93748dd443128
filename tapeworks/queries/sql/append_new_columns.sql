SELECT trade_id, symbol, price_usd, quantity, trade_value_usd, event_timestamp, is_buyer_maker, trade_side,
       if(arrived >= TIMESTAMP '2025-01-01', b, NULL) AS buyer_order_id,
       if(arrived >= TIMESTAMP '2025-01-01', a, NULL) AS seller_order_id
FROM @facts
