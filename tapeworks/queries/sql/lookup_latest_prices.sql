SELECT key, value, key[11:] AS symbol, window_end, avg_price, batch_id, updated_at
FROM @served_values
WHERE starts_with(key, 'avg_price:')
