WITH minutes AS (
    SELECT DISTINCT resource, date_trunc('minute', ts) AS start
    FROM @samples WHERE metric = 'consumer_lag_ms' AND value > 60000
), runs AS (
    SELECT resource, min(start) AS lag_start, max(start) + INTERVAL 1 MINUTE AS lag_end
    FROM (SELECT *, start - to_minutes(row_number() OVER (PARTITION BY resource ORDER BY start)) AS run FROM minutes)
    GROUP BY resource, run
)
SELECT resource, lag_start, lag_end, count(e_time) AS trade_count, coalesce(sum(trade_value_usd), 0) AS volume_usd,
       count(*) FILTER (arrived > epoch_ms(e_time + 60000)) AS delayed_trades
FROM runs LEFT JOIN @market_trades ON event_timestamp >= lag_start AND event_timestamp < lag_end
GROUP BY ALL
