SELECT unnest(list_filter([if(trade_id IS NULL, 'trade_id', NULL),
                           if(price_usd IS NULL, 'price_usd', NULL),
                           if(quantity IS NULL, 'quantity', NULL),
                           if(event_timestamp IS NULL, 'event_timestamp', NULL)],
                          lambda name: name IS NOT NULL)) AS column_name,
       symbol, trade_id, price_usd, quantity, event_timestamp
FROM @facts
