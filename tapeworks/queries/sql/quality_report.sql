WITH facts AS (SELECT * FROM @facts), hours AS (SELECT DISTINCT symbol, trade_hour FROM facts),
trades AS (
    SELECT 'facts' AS table_name, * FROM facts
    UNION ALL
    SELECT 'staging', * FROM facts WHERE year = '2025' AND month = '01' AND day = '01'
), cells AS (
    SELECT table_name,
           unnest(['symbol', 'price_usd', 'quantity', 'trade_id', 'event_timestamp', 'trade_side']) AS column_name,
           unnest([symbol, price_usd::VARCHAR, quantity::VARCHAR, trade_id::VARCHAR, event_timestamp::VARCHAR,
                   trade_side]) AS value
    FROM trades
    UNION ALL
    SELECT 'summary', unnest(['summary_id', 'symbol', 'trade_hour']),
           unnest([concat(symbol, '-', trade_hour), symbol, trade_hour::VARCHAR])
    FROM hours
), offences AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM cells WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique' FROM cells GROUP BY table_name, column_name, value HAVING count(value) > 1
    UNION ALL
    SELECT table_name, column_name, 'accepted_values' FROM cells
    WHERE value NOT IN ('BUY', 'SELL') GROUP BY table_name, column_name, value
), checks AS (
    SELECT table_name, unnest(names) AS column_name, check_name FROM (VALUES
        ('staging', 'not_null', ['symbol', 'price_usd', 'quantity', 'trade_id', 'event_timestamp']),
        ('staging', 'unique', ['trade_id']),
        ('facts', 'not_null', ['symbol', 'price_usd', 'quantity', 'trade_id', 'event_timestamp']),
        ('facts', 'unique', ['trade_id']),
        ('facts', 'accepted_values', ['trade_side']),
        ('summary', 'not_null', ['summary_id', 'symbol', 'trade_hour']),
        ('summary', 'unique', ['summary_id'])
    ) AS declared(table_name, check_name, names)
)
SELECT checks.*, count(offences.check_name) AS failures, count(offences.check_name) = 0 AS passed
FROM checks LEFT JOIN offences USING (table_name, column_name, check_name)
GROUP BY ALL
