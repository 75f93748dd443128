SELECT symbol, price_usd, quantity, trade_id, event_timestamp, is_buyer_maker, year, month, day, hour
FROM @facts
WHERE year = '2025' AND month = '01' AND day = '01'
