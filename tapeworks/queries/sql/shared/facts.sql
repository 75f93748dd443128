-- Raw trades with a symbol whose price and quantity are each missing or numeric.
SELECT *, price_usd * quantity AS trade_value_usd, m AS is_buyer_maker,
       CASE WHEN m THEN 'SELL' ELSE 'BUY' END AS trade_side,
       date_trunc('hour', event_timestamp) AS trade_hour
FROM @raw_numbers
WHERE s IS NOT NULL AND (p IS NULL OR price_usd IS NOT NULL) AND (q IS NULL OR quantity IS NOT NULL)
