WITH claimed AS (
    SELECT symbol, trade_hour, count(*) AS copies, sum(trade_count) AS trades FROM @appended_summary GROUP BY ALL
), actual AS (
    SELECT symbol, trade_hour, count(*) AS trades FROM @appended_facts GROUP BY ALL
)
SELECT coalesce(claimed.symbol, actual.symbol) AS symbol, coalesce(claimed.trade_hour, actual.trade_hour) AS trade_hour,
       coalesce(copies, 0) AS summary_rows, CAST(coalesce(claimed.trades, 0) AS BIGINT) AS summarised_trades,
       coalesce(actual.trades, 0) AS fact_trades,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN actual.trades IS NULL THEN 'orphan'
            WHEN copies > 1 THEN 'repeated'
            ELSE 'miscounted' END AS finding
FROM claimed FULL JOIN actual
    ON claimed.symbol = actual.symbol AND claimed.trade_hour IS NOT DISTINCT FROM actual.trade_hour
WHERE copies IS DISTINCT FROM 1 OR claimed.trades IS DISTINCT FROM actual.trades
