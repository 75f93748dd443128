SELECT s AS symbol, lag(t) OVER ids + 1 AS first_missing_id, t - 1 AS last_missing_id,
       t - lag(t) OVER ids - 1 AS missing_count, lag(max(e_time)) OVER ids AS before_ms, min(e_time) AS after_ms
FROM raw_trades
WHERE s IS NOT NULL AND t IS NOT NULL
GROUP BY s, t
WINDOW ids AS (PARTITION BY s ORDER BY t)
QUALIFY missing_count > 0
