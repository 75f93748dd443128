WITH expected AS (
    SELECT symbol, max(window_start) + INTERVAL 10 SECOND AS expected_end FROM @raw_ticks GROUP BY symbol
), served AS (
    SELECT key, key[11:] AS symbol, window_end AS served_end FROM @served_values WHERE starts_with(key, 'avg_price:')
)
SELECT symbol, expected_end, served_end,
       CASE WHEN key IS NULL THEN 'missing'
            WHEN expected_end IS NULL THEN 'orphan'
            WHEN served_end IS NULL THEN 'unreadable'
            WHEN served_end < expected_end THEN 'stale'
            ELSE 'current' END AS status
FROM expected FULL JOIN served USING (symbol)
