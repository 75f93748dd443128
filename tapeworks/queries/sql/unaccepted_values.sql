SELECT 'e' AS column_name, e AS value, count(*) AS row_count FROM raw_trades WHERE e <> 'trade' GROUP BY e
UNION ALL
SELECT 'trade_side', trade_side, count(*) FROM @facts WHERE trade_side NOT IN ('BUY', 'SELL') GROUP BY trade_side
